WITH added AS (SELECT * FROM list_feedback WHERE rank_model <= 10),
merged AS (
    SELECT profile, movie_id, rating FROM saved_ratings UNION ALL SELECT profile, movie_id, rating FROM added
),
cosines AS (
    SELECT profile, sum(a.weight * b.weight) AS cosine
    FROM serving_profiles a JOIN (WITH saved_ratings AS (FROM merged) FROM $serving_profiles) b USING (profile, token)
    GROUP BY profile
),
turnover AS (
    SELECT profile, count(earlier.rank) AS n_kept, count(*) - count(earlier.rank) AS n_new
    FROM refine_recommendations LEFT JOIN recommend_movies earlier USING (profile, movie_id) GROUP BY profile
)
SELECT profile, count(*)::INTEGER AS n_feedback, avg(abs(rating - pred_rating)) AS feedback_mae,
       user_mean AS mean_before, mean_after, coalesce(cosine, 0) AS taste_cosine,
       coalesce(n_kept, 0)::INTEGER AS n_kept, coalesce(n_new, 0)::INTEGER AS n_new
FROM added JOIN profile_readiness USING (profile)
     JOIN (SELECT profile, avg(rating) AS mean_after FROM merged GROUP BY profile) USING (profile)
     LEFT JOIN cosines USING (profile) LEFT JOIN turnover USING (profile)
GROUP BY ALL
