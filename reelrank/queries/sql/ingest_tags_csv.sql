SELECT record_id, len(texts) = 4 AND integers[2] IS NOT NULL AS valid, if(valid, integers[1], NULL) AS user_id,
       if(valid, integers[2], NULL) AS movie_id, if(valid, texts[3], NULL) AS tag,
       if(valid, integers[4], NULL) AS tagged_at
FROM record_fields WHERE file_name = 'tags.csv' AND raw_text <> 'userId,movieId,tag,timestamp'
