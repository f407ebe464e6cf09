-- DuckDB has no compatibility decomposition, so the Latin ligatures are spelled out.
WITH words AS (
    SELECT movie_id, unnest(regexp_extract_all(
               strip_accents(replace(replace(replace(corpus, 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl')), '[\pL\pN_]{2,}'
           )) AS token
    FROM movie_text_corpus
)
SELECT movie_id, token, count(*) AS tf FROM words WHERE token NOT IN (SELECT word FROM stop_words) GROUP BY ALL
