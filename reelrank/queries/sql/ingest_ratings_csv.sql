SELECT record_id,
       len(texts) = 4 AND integers[1] IS NOT NULL AND integers[2] IS NOT NULL AND integers[4] IS NOT NULL
           AND regexp_full_match(coalesce(texts[3], 'NaN'), 'NaN|-?[0-9]{1,18}(\.[0-9]+)?') AS valid,
       if(valid, integers[1], NULL) AS user_id, if(valid, integers[2], NULL) AS movie_id,
       if(valid, try_cast(nullif(texts[3], 'NaN') AS DOUBLE), NULL) AS rating, if(valid, integers[4], NULL) AS rated_at
FROM record_fields WHERE file_name = 'ratings.csv' AND raw_text <> 'userId,movieId,rating,timestamp'
