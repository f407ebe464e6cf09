WITH sums AS (
    SELECT user_id, token, sum((rating - user_mean_rating) * weight) AS total
    FROM training_rows JOIN training_means USING (user_id) JOIN movie_tfidf USING (movie_id)
    WHERE n_rows >= 5 AND rating - user_mean_rating > 1e-12
    GROUP BY ALL
)
SELECT user_id, token, total / sqrt(sum(total ^ 2) OVER (PARTITION BY user_id)) AS weight FROM sums
