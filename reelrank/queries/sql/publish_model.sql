WITH features AS (
    SELECT term_id AS feature_index, 'genre:' || token AS feature FROM fit_vocabulary
    UNION ALL
    SELECT (SELECT count(*) FROM fit_vocabulary) + unnest(range(5)),
           unnest(['num:global_mean_rating', 'num:log1p_rating_count', 'num:year_norm', 'user_mean_rating',
                   'user_movie_sim'])
)
SELECT feature_index::INTEGER AS feature_index, feature, coalesce(w.coef, 0) AS coef, w.coef IS NOT NULL AS in_model,
       coalesce((SELECT coef FROM model_weights WHERE feature = 'intercept'), 0) AS intercept
FROM features LEFT JOIN model_weights w USING (feature)
