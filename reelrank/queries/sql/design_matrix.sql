SELECT user_id, movie_id, rated_at, rating, n_terms, mean_rating, log1p_rating_count, year_norm, user_mean_rating,
       coalesce(user_movie_sim, 0) AS user_movie_sim
FROM training_rows JOIN movie_features USING (movie_id) JOIN training_means USING (user_id)
     LEFT JOIN rated_similarities USING (user_id, movie_id)
