SELECT profile, row_number() OVER (ORDER BY file_name) AS list_position, valid,
       CASE WHEN valid THEN count(DISTINCT movie_id) END::INTEGER AS n_ratings
FROM profile_file_entries GROUP BY profile, file_name, valid
