WITH verdicts AS (
    SELECT record_id, valid FROM ingest_movies_csv UNION ALL SELECT record_id, valid FROM ingest_links_csv
    UNION ALL SELECT record_id, valid FROM ingest_ratings_csv UNION ALL SELECT record_id, valid FROM ingest_tags_csv
    UNION ALL SELECT record_id, false FROM csv_records
    WHERE file_name NOT IN ('movies.csv', 'links.csv', 'ratings.csv', 'tags.csv')
)
SELECT delivery_id, file_name, count(*) AS n_records, count(*) FILTER (valid IS NULL) AS n_headers,
       count(*) FILTER (valid) AS n_valid, count(*) FILTER (NOT valid) AS n_invalid
FROM csv_records LEFT JOIN verdicts USING (record_id) GROUP BY ALL
