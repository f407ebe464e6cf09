SELECT movie_id, token, term_id, tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY movie_id)) AS weight
FROM movie_token_counts JOIN fit_vocabulary USING (token)
