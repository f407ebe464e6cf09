-- One row per entry of each .json file, and one without a key for a file that has none.
WITH files AS (
    SELECT file_name, left(file_name, -5) AS profile,
           CASE WHEN try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(body, ',\s*\}\s*\z') THEN body END AS object
    FROM profile_files WHERE ends_with(file_name, '.json')
),
entries AS (
    SELECT file_name, profile, object, entry.id AS place, entry.key, entry.value ->> '$' AS text
    FROM files LEFT JOIN LATERAL json_each(object) entry ON true
)
SELECT file_name, profile, place, try_cast(key AS BIGINT) AS movie_id, try_cast(text AS DOUBLE) AS rating,
       bool_and(object IS NOT NULL AND (key IS NULL OR coalesce(
           regexp_full_match(key, '[0-9]{1,18}') AND isfinite(try_cast(text AS DOUBLE))
           AND regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false
       ))) OVER (PARTITION BY file_name) AS valid
FROM entries
