SELECT profile, (SELECT count(*) FROM saved_ratings s WHERE s.profile = a.profile)::INTEGER AS n_saved,
       profile NOT IN (SELECT profile FROM saved_ratings) AS is_new, count(*) AS n_answers
FROM parse_answers a GROUP BY profile
