SELECT profile, count(movie_id) AS n_rated
FROM open_session_profiles LEFT JOIN upsert_saved_ratings USING (profile) GROUP BY profile
