WITH errors AS (
    SELECT 'model' AS predictor, pred_rating - rating AS error FROM score_interactions
    UNION ALL SELECT 'global_mean', (SELECT avg(rating) FROM usable_ratings) - rating FROM design_matrix
    UNION ALL SELECT 'movie_mean', mean_rating - rating FROM design_matrix
    UNION ALL SELECT 'user_mean', user_mean_rating - rating FROM design_matrix
)
SELECT predictor, count(error) AS n_rows, avg(abs(error)) AS mae, avg(error ^ 2) AS mse, sqrt(mse) AS rmse
FROM (SELECT unnest(['model', 'global_mean', 'movie_mean', 'user_mean']) AS predictor)
     LEFT JOIN errors USING (predictor)
GROUP BY predictor
