SELECT record_id, len(texts) = 3 AND integers[1] IS NOT NULL AS valid, if(valid, integers[1], NULL) AS movie_id,
       if(valid, texts[2], NULL) AS title, if(valid, texts[3], NULL) AS genres
FROM record_fields WHERE file_name = 'movies.csv' AND raw_text <> 'movieId,title,genres'
