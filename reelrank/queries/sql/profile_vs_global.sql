WITH tokens AS (SELECT token, df / max(df) OVER () AS global_importance FROM fit_vocabulary),
grid AS (SELECT * FROM (SELECT profile, max(weight) AS peak FROM serving_profiles GROUP BY profile), tokens),
chosen AS (
    SELECT profile, token, coalesce(weight, 0) / peak AS user_profile, global_importance
    FROM grid LEFT JOIN serving_profiles USING (profile, token)
    QUALIFY row_number() OVER (PARTITION BY profile ORDER BY round(user_profile, 9) DESC, token) <= 15
         OR row_number() OVER (PARTITION BY profile ORDER BY round(global_importance, 9) DESC, token) <= 15
)
SELECT *, row_number() OVER (PARTITION BY profile ORDER BY round(user_profile, 9), token)::INTEGER AS list_position
FROM chosen
