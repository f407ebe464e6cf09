WITH weekly AS (
    SELECT date_trunc('week', make_timestamp(rated_at * 1000000))::DATE AS week_start, movie_id, title,
           count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM usable_ratings JOIN movies USING (movie_id) GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_ratings DESC, movie_id)::INTEGER AS rank,
       movie_id, title, n_ratings, mean_rating
FROM weekly QUALIFY rank <= 10
