WITH saved_ratings AS (
    SELECT user_id AS profile, movie_id, rating FROM stream_latest_ratings
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
)
SELECT profile AS user_id, rank, movie_id, pred_rating FROM $recommend_movies
