SELECT *, 'file' AS origin FROM read_profile_files
UNION ALL
SELECT profile, movie_id, rating, 'saved' FROM saved_ratings
WHERE profile NOT IN (SELECT profile FROM list_profiles WHERE valid)
