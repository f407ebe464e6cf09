SELECT profile, movie_id, rating, pred_rating, rank_model
FROM answered_ratings JOIN candidate_rankings USING (profile, movie_id) WHERE phase = 'refine'
