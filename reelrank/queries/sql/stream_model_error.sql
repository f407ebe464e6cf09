WITH errors AS (
    SELECT date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month_start,
           intercept + text_effect + numeric_effect + per_user_mean * user_mean_rating + per_sim * user_movie_sim
               - rating AS error
    FROM streamed_features JOIN movie_effects USING (movie_id)
)
SELECT month_start, count(*) AS n_rows, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse
FROM errors GROUP BY month_start
