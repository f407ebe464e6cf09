SELECT user_id, movie_id, 10 * sum(m.weight * p.weight) AS user_movie_sim
FROM (SELECT DISTINCT user_id, movie_id FROM ratings) JOIN movie_tfidf m USING (movie_id)
     JOIN training_profiles p USING (user_id, token)
GROUP BY ALL
