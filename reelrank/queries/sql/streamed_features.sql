SELECT user_id, movie_id, rated_at, rating, mean_rating, log1p_rating_count, year_norm,
       coalesce(user_mean_rating, (SELECT avg(rating) FROM usable_ratings)) AS user_mean_rating,
       coalesce(user_movie_sim, 0) AS user_movie_sim
FROM usable_ratings JOIN movie_features USING (movie_id) LEFT JOIN training_means USING (user_id)
     LEFT JOIN rated_similarities USING (user_id, movie_id)
