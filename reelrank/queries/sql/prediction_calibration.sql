SELECT floor(2 * least(greatest(round(pred_rating, 9), 1), 5))::INTEGER AS half_stars, count(*) AS n_rows,
       count(*) FILTER (round(pred_rating, 9) NOT BETWEEN 1 AND 5) AS n_clamped,
       avg(pred_rating) AS mean_pred, avg(rating) AS mean_actual, avg(abs(pred_rating - rating)) AS mae
FROM score_interactions GROUP BY half_stars
