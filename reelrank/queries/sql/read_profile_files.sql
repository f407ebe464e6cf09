SELECT profile, movie_id, arg_max(rating, place) AS rating FROM profile_file_entries
WHERE valid AND movie_id IS NOT NULL GROUP BY ALL
