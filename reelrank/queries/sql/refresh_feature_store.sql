WITH movies AS (SELECT movie_id, title, genres FROM merge_delivered_catalog),
ratings AS (FROM ratings_with_deliveries),
movie_tags AS (FROM tags_with_deliveries)
SELECT movie_id, outcome = 'inserted' AS is_new, tmdb_id, n_ratings, mean_rating, year, year_norm, n_terms, weight_sum
FROM $movie_features JOIN merge_delivered_catalog USING (movie_id)
