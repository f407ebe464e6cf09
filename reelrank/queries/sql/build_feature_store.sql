SELECT movie_id, title, genres, tmdb_id, n_ratings, mean_rating, log1p_rating_count, year, year_norm, n_terms,
       weight_sum
FROM movie_features LEFT JOIN movie_links USING (movie_id)
