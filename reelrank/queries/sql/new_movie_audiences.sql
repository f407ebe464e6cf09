WITH saved_ratings AS (
    SELECT user_id AS profile, movie_id, rating FROM stream_latest_ratings
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
),
pairs AS (
    SELECT movie_id, profile AS user_id, sum(t.weight * m.weight) AS similarity
    FROM $serving_profiles t JOIN vectorize_new_movies m USING (token) GROUP BY ALL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, user_id)::INTEGER AS rank,
       user_id, similarity
FROM pairs ANTI JOIN (FROM ratings_with_deliveries WHERE isfinite(rating)) USING (user_id, movie_id)
WHERE round(similarity, 9) > 0 QUALIFY rank <= 100
