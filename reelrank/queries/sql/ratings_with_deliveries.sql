SELECT user_id, movie_id, rating, rated_at FROM ratings
UNION ALL SELECT user_id, movie_id, rating, rated_at FROM ingest_ratings_csv WHERE valid
