-- Every servable profile against every catalog movie that it hasn't rated.
WITH cosines AS (
    SELECT profile, movie_id, sum(p.weight * m.weight) AS cosine
    FROM serving_profiles p JOIN movie_tfidf m USING (token) GROUP BY ALL
),
pairs AS (SELECT * FROM profile_readiness JOIN movie_effects ON reject_reason IS NULL)
SELECT profile, movie_id, coalesce(cosine, 0) AS sim_to_profile, text_effect, numeric_effect,
       per_user_mean * user_mean AS mean_effect, per_sim * 10 * sim_to_profile AS taste_effect,
       intercept + text_effect + numeric_effect + mean_effect + taste_effect AS pred_rating
FROM pairs LEFT JOIN cosines USING (profile, movie_id) ANTI JOIN saved_ratings USING (profile, movie_id)
