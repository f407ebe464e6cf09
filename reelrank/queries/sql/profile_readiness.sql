WITH marked AS (
    SELECT profile, rating, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN rating END AS known
    FROM saved_ratings
)
SELECT profile, count(*)::INTEGER AS n_saved, count(known)::INTEGER AS n_known, favg(rating) AS user_mean,
       favg(known) AS baseline, count(*) >= 10 AS enough,
       CASE WHEN count(known) = 0 THEN 'no_known_movie'
            WHEN max(known) - favg(known) <= 1e-12 AND sum(known) <= 0 THEN 'bad_weights' END AS reject_reason
FROM marked GROUP BY profile
