WITH widespread AS (
    SELECT token, row_number() OVER (ORDER BY df DESC, token)::INTEGER AS token_rank FROM fit_vocabulary
    QUALIFY token_rank <= 8
)
SELECT token, row_number() OVER (PARTITION BY token ORDER BY popularity_rank)::INTEGER AS rank, token_rank,
       movie_id, n_ratings
FROM widespread JOIN movie_token_counts USING (token) JOIN eligible_movies USING (movie_id)
QUALIFY rank <= 200
