SELECT movie_id, tag FROM movie_tags UNION ALL SELECT movie_id, tag FROM ingest_tags_csv WHERE valid
