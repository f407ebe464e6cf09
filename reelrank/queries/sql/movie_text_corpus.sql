WITH cleaned AS (SELECT movie_id, trim(regexp_replace(lower(tag), '[^a-z0-9]+', ' ', 'g')) AS tag FROM movie_tags),
genre_texts AS (
    SELECT movie_id, regexp_replace(lower(replace(nullif(genres, '(no genres listed)'), '|', ' ')),
                                    '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS genre_text
    FROM movies
)
SELECT movie_id, count(tag) AS n_tags,
       concat_ws(' ', nullif(genre_text, ''), string_agg(tag, ' ' ORDER BY tag)) AS corpus
FROM genre_texts LEFT JOIN (SELECT * FROM cleaned WHERE tag <> '') USING (movie_id)
GROUP BY movie_id, genre_text
