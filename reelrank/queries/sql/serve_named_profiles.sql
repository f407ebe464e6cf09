SELECT profile, coalesce(lists.rank, 0) AS rank,
       CASE WHEN valid IS NULL THEN 'new' WHEN NOT valid THEN 'invalid' WHEN n_ratings < 10 THEN 'too_few'
            WHEN lists.rank IS NULL THEN 'no_list' ELSE 'ok' END AS status,
       movie_id, title, pred_rating, CASE WHEN valid IS NULL THEN 0 ELSE n_ratings END AS n_saved
FROM open_session_profiles LEFT JOIN list_profiles USING (profile)
     LEFT JOIN recommend_from_profile_files lists USING (profile)
