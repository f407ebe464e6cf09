WITH saved_ratings AS (
    SELECT profile, movie_id, rating FROM upsert_saved_ratings JOIN session_sizes USING (profile) WHERE n_rated >= 10
)
SELECT profile, coalesce(lists.rank, 0) AS rank,
       CASE WHEN n_rated < 10 THEN 'too_few' WHEN lists.rank IS NULL THEN 'no_list' ELSE 'ok' END AS status,
       movie_id, pred_rating, (n_rated + coalesce(n_added, 0))::INTEGER AS n_saved
FROM session_sizes LEFT JOIN $refine_recommendations lists USING (profile)
     LEFT JOIN (SELECT profile, count(*) AS n_added FROM $list_feedback WHERE rank_model <= 10 GROUP BY profile)
         USING (profile)
