WITH added AS (SELECT profile, movie_id, rating FROM list_feedback WHERE rank_model <= 10),
merged AS (SELECT profile, movie_id, rating FROM saved_ratings UNION ALL SELECT * FROM added)
SELECT profile, rank, movie_id, pred_rating,
       (SELECT count(*) FROM added WHERE added.profile = lists.profile)::INTEGER AS n_feedback
FROM (WITH saved_ratings AS (FROM merged) FROM $recommend_movies) lists
