SELECT unnest(['csv', 'parquet']) AS file_format, * FROM (
    SELECT movie_id, nullif(title, '') AS title, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(rating) AS n_rated, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
    FROM build_interactions GROUP BY ALL
)
