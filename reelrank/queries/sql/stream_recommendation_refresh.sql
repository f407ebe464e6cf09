WITH served AS (SELECT profile, n_total AS n_saved FROM stream_onboarding_progress WHERE enough AND n_new > 0),
saved_ratings AS (SELECT profile, movie_id, rating FROM upsert_saved_ratings JOIN served USING (profile))
SELECT profile, rank, movie_id, pred_rating, n_saved FROM $recommend_movies JOIN served USING (profile)
