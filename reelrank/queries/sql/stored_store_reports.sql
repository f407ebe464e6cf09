-- Making all other words stop words gives the statements the store's smaller vocabulary.
WITH kept AS (
    SELECT token FROM movie_token_counts GROUP BY token HAVING count(*) >= 20 ORDER BY sum(tf) DESC, token LIMIT 2000
),
other_words AS (SELECT word FROM stop_words UNION SELECT token FROM movie_token_counts ANTI JOIN kept USING (token)),
named AS (FROM saved_ratings SEMI JOIN open_session_profiles USING (profile))
FROM (
    WITH stop_words AS (FROM other_words), saved_ratings AS (FROM named)
    SELECT 'comparison' AS report, profile AS subject, rank_profile AS rank, movie_id, title AS label,
           sim_to_profile AS score, rank_model AS other_rank, pred_rating AS other_score
    FROM $compare_rankings
    UNION ALL SELECT 'search', search_id::VARCHAR, rank, movie_id, title, NULL, NULL, NULL FROM search_titles
    UNION ALL SELECT 'neighbours', movie_id::VARCHAR, rank, similar_id, title, similarity, NULL, NULL
    FROM $similar_movies SEMI JOIN search_titles USING (movie_id)
    UNION ALL SELECT 'taste', profile, rank, movie_id, title, sim_to_profile, NULL, NULL FROM $top_movies_for_profile
    UNION ALL SELECT 'tokens', profile, list_position, NULL, token, user_profile, NULL, global_importance
    FROM $profile_vs_global
)
