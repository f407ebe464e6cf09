WITH lists AS (SELECT * FROM candidate_rankings WHERE rank_model <= 10),
tokens AS (
    SELECT profile, movie_id, first(token ORDER BY round(p.weight * m.weight, 9) DESC, token) AS top_token
    FROM lists JOIN movie_tfidf m USING (movie_id) JOIN serving_profiles p USING (profile, token) GROUP BY ALL
)
SELECT profile, rank_model AS rank, movie_id, pred_rating, text_effect, numeric_effect, mean_effect, taste_effect,
       top_token
FROM lists LEFT JOIN tokens USING (profile, movie_id)
