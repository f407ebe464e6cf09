WITH started AS (SELECT profile, movie_id, rating FROM upsert_saved_ratings JOIN session_sizes USING (profile)),
added AS (
    WITH saved_ratings AS (FROM started) SELECT profile, movie_id, rating FROM $list_feedback WHERE rank_model <= 30
),
lists AS (WITH saved_ratings AS (FROM started UNION ALL FROM added) FROM $recommend_movies)
SELECT profile, rank, movie_id, pred_rating, round(least(greatest(pred_rating, 1), 5), 2) AS display_rating,
       (SELECT count(*) FROM added WHERE added.profile = lists.profile)::INTEGER AS n_feedback,
       n_rated < 4 AS few_ratings
FROM lists JOIN session_sizes USING (profile)
