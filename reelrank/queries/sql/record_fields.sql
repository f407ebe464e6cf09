-- The unquoted fields of each record, null where they are empty, and those that are integers as such.
WITH split AS (
    SELECT *, regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS quoted FROM csv_records
),
unquoted AS (
    SELECT record_id, delivery_id, file_name, raw_text,
           CASE WHEN array_to_string(quoted, ',') = raw_text THEN
               [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') FOR field IN quoted]
           ELSE [] END AS texts
    FROM split
)
SELECT *, [CASE WHEN regexp_full_match(text, '-?[0-9]{1,18}') THEN try_cast(text AS BIGINT) END FOR text IN texts]
           AS integers
FROM unquoted
