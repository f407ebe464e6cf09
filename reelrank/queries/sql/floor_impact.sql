WITH saved_ratings AS (
    SELECT * FROM read_profile_files SEMI JOIN open_session_profiles USING (profile)
    QUALIFY count(*) OVER (PARTITION BY profile) >= 10
),
settings(floors, by_year, by_count) AS (
    VALUES ('both', true, true), ('year_only', true, false), ('count_only', false, true), ('none', false, false)
),
ranked AS (
    SELECT profile, floors, movie_id, pred_rating, n_ratings,
           row_number() OVER (
               PARTITION BY profile, floors ORDER BY round(pred_rating, 9) DESC, n_ratings DESC, movie_id
           ) AS rank
    FROM $unrated_scores JOIN movie_features USING (movie_id)
         JOIN settings ON (NOT by_year OR year >= 1990) AND (NOT by_count OR n_ratings >= 50)
),
marked AS (SELECT *, bool_or(floors = 'both' AND rank <= 10) OVER (PARTITION BY profile, movie_id) AS usual FROM ranked)
SELECT profile, floors, count(movie_id) AS n_candidates, (count(*) FILTER (rank <= 10 AND NOT usual))::INTEGER AS n_new,
       arg_min(movie_id, rank) AS top_movie_id, avg(pred_rating) FILTER (rank <= 10) AS mean_pred,
       avg(n_ratings) FILTER (rank <= 10) AS mean_n_ratings
FROM $profile_readiness JOIN settings ON reject_reason IS NULL LEFT JOIN marked USING (profile, floors)
GROUP BY ALL
