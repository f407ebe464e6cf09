SELECT record_id, len(texts) = 3 AND integers[1] IS NOT NULL AND (texts[3] IS NULL OR integers[3] IS NOT NULL) AS valid,
       if(valid, integers[1], NULL) AS movie_id, if(valid, integers[3], NULL) AS tmdb_id
FROM record_fields WHERE file_name = 'links.csv' AND raw_text <> 'movieId,imdbId,tmdbId'
