WITH saved_ratings AS (FROM read_profile_files),
started AS (SELECT profile, movie_id, rating FROM $upsert_saved_ratings),
added AS (
    WITH saved_ratings AS (FROM started) SELECT profile, movie_id, rating FROM $list_feedback WHERE rank_model <= 30
),
finished AS (SELECT profile, count(*) AS n, avg(rating) AS mean FROM (FROM started UNION ALL FROM added) GROUP BY ALL),
outcomes AS (
    SELECT profile, n_ratings,
           CASE WHEN NOT valid THEN 'invalid' WHEN n_answers IS NULL THEN 'untouched'
                WHEN valid IS NULL THEN 'created' ELSE 'resumed' END AS outcome
    FROM list_profiles FULL JOIN open_session_profiles USING (profile)
),
lists AS (FROM $two_phase_session WHERE profile NOT IN (SELECT profile FROM outcomes WHERE outcome = 'invalid'))
SELECT profile, coalesce(lists.rank, 0) AS rank, outcome, movie_id, pred_rating,
       CASE WHEN outcome <> 'invalid' THEN coalesce(n_ratings, 0) END AS n_before,
       CASE WHEN outcome <> 'invalid' THEN coalesce(n, 0)::INTEGER END AS n_after,
       CASE WHEN outcome <> 'invalid' THEN mean END AS mean_after
FROM outcomes LEFT JOIN lists USING (profile) LEFT JOIN finished USING (profile)
