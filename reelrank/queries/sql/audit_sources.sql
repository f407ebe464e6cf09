WITH catalog AS (SELECT movie_id FROM movies)
SELECT 'rating_unusable' AS check_name, count(*) AS n_rows,
       count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS n_flagged
FROM ratings
UNION ALL
SELECT 'rating_out_of_range', count(*), count(*) FILTER (isfinite(rating) AND (rating < 0.5 OR rating > 5))
FROM ratings
UNION ALL
SELECT 'rating_unknown_movie', count(*), count(*) FILTER (movie_id NOT IN (FROM catalog)) FROM ratings
UNION ALL
SELECT 'rating_repeated_pair', count(*), count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
UNION ALL
SELECT 'tag_empty', count(*), count(*) FILTER (tag IS NULL OR NOT regexp_matches(lower(tag), '[a-z0-9]'))
FROM movie_tags
UNION ALL
SELECT 'tag_unknown_movie', count(*), count(*) FILTER (movie_id NOT IN (FROM catalog)) FROM movie_tags
UNION ALL
SELECT 'movie_no_year', count(*), count(*) FILTER (year IS NULL) FROM title_years
UNION ALL
SELECT 'movie_unrated', count(*), count(*) FILTER (n_ratings = 0) FROM movie_rating_stats
UNION ALL
SELECT 'movie_no_link', count(*), count(*) FILTER (tmdb_id IS NULL) FROM movies LEFT JOIN movie_links USING (movie_id)
UNION ALL
SELECT 'link_unknown_movie', count(*), count(*) FILTER (movie_id NOT IN (FROM catalog)) FROM movie_links
