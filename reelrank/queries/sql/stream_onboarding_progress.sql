SELECT profile,
       CASE WHEN bool_or(status = 'quit') THEN 'quit'
            WHEN count(DISTINCT movie_id) FILTER (status = 'accepted') = 20 THEN 'complete' ELSE 'open' END
           AS session_state,
       count(DISTINCT movie_id) FILTER (status = 'accepted')::INTEGER AS n_new,
       count(*) FILTER (status = 'skipped') AS n_skipped, count(*) FILTER (status = 'rejected') AS n_rejected,
       count(*) FILTER (status = 'ignored') AS n_ignored, n_rated::INTEGER AS n_total, n_rated >= 10 AS enough
FROM parse_answers JOIN session_sizes USING (profile) WHERE phase = 'onboard' GROUP BY profile, n_rated
