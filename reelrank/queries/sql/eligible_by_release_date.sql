WITH dated AS (
    SELECT movie_id, year(try_cast(release_date AS DATE))::INTEGER AS release_year, n_ratings, vote_count,
           CASE WHEN NOT isnan(popularity) THEN popularity END AS popularity
    FROM movie_rating_stats JOIN movie_links USING (movie_id) JOIN movie_details USING (tmdb_id)
    WHERE regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT *, row_number() OVER (
           ORDER BY n_ratings DESC, vote_count DESC NULLS LAST, popularity DESC NULLS LAST, movie_id
       ) AS popularity_rank
FROM dated WHERE release_year >= 1990 AND n_ratings >= 50
