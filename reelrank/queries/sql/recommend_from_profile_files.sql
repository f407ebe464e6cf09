WITH saved_ratings AS (SELECT * FROM read_profile_files QUALIFY count(*) OVER (PARTITION BY profile) >= 10)
SELECT profile, rank, movie_id, title, pred_rating FROM $recommend_movies
