WITH pieces AS (
    SELECT DISTINCT movie_id,
           lower(regexp_replace(unnest(string_split(genres, '|')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'))
               AS piece
    FROM movies
)
SELECT coalesce(piece, '(no genres listed)') AS genre, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       avg(pred_rating - rating) AS bias, avg(abs(pred_rating - rating)) AS mae,
       sqrt(avg((pred_rating - rating) ^ 2)) AS rmse
FROM score_interactions LEFT JOIN (SELECT * FROM pieces WHERE piece <> '') USING (movie_id)
GROUP BY genre
