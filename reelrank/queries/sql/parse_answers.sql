WITH trimmed AS (
    SELECT DISTINCT answer_id, phase, movie_id,
           regexp_replace(coalesce(profile, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS name,
           replace(lower(regexp_replace(coalesce(answer, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')), ',', '.')
               AS text
    FROM session_answers
),
alone AS (
    SELECT answer_id, if(name = '', 'default', name) AS profile, phase, movie_id, try_cast(text AS DOUBLE) AS number,
           CASE WHEN text = '' THEN 'skipped'
                WHEN regexp_full_match(text, '\+?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?') AND number BETWEEN 1 AND 5
                    THEN 'accepted'
                WHEN text = 'q' AND phase = 'onboard' THEN 'quit'
                ELSE 'rejected' END AS meaning
    FROM trimmed
),
marked AS (
    SELECT *, meaning = 'accepted'
              AND answer_id = min(answer_id) OVER (PARTITION BY profile, phase, movie_id, meaning) AS is_new_movie
    FROM alone
),
judged AS (
    SELECT *, if(phase = 'onboard' AND (count(*) FILTER (meaning = 'quit') OVER earlier > 0
                                        OR count(*) FILTER (is_new_movie) OVER earlier >= 20),
                 'ignored', meaning) AS status
    FROM marked
    WINDOW earlier AS (PARTITION BY profile, phase ORDER BY answer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT answer_id, profile, phase, movie_id, status, CASE WHEN status = 'accepted' THEN number END AS rating FROM judged
