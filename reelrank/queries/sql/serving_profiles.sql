WITH sums AS (
    SELECT profile, token, sum(preference * weight) AS total FROM liked_movies JOIN movie_tfidf USING (movie_id)
    GROUP BY ALL
)
SELECT profile, token, total / sqrt(sum(total ^ 2) OVER (PARTITION BY profile)) AS weight FROM sums WHERE total <> 0
