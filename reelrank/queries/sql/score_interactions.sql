SELECT user_id, movie_id, rated_at, rating,
       intercept + text_effect + numeric_effect + per_user_mean * user_mean_rating + per_sim * user_movie_sim
           AS pred_rating,
       round(least(greatest(pred_rating, 1), 5), 2) AS display_rating
FROM design_matrix JOIN movie_effects USING (movie_id)
