WITH answered AS (
    SELECT profile, movie_id, arg_max(rating, answer_id) AS rating FROM parse_answers
    WHERE status = 'accepted' GROUP BY ALL
)
SELECT CASE WHEN n_saved < 5 THEN '1-4' WHEN n_saved < 10 THEN '5-9' WHEN n_saved < 20 THEN '10-19' ELSE '20+' END
           AS size_band,
       count(DISTINCT profile) AS n_profiles, count(*) AS n_answers, avg(pred_rating - rating) AS bias,
       avg(abs(pred_rating - rating)) AS mae, sqrt(avg((pred_rating - rating) ^ 2)) AS rmse
FROM answered JOIN unrated_scores USING (profile, movie_id) JOIN profile_readiness USING (profile)
GROUP BY size_band
