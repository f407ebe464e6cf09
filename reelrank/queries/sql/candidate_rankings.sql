SELECT *,
       row_number() OVER (PARTITION BY profile ORDER BY round(pred_rating, 9) DESC, n_ratings DESC, movie_id)::INTEGER
           AS rank_model,
       row_number() OVER (PARTITION BY profile ORDER BY round(sim_to_profile, 9) DESC, movie_id)::INTEGER
           AS rank_profile
FROM unrated_scores JOIN eligible_movies USING (movie_id)
