WITH overall AS (SELECT avg(rating) AS global_mean FROM usable_ratings)
SELECT movie_id, count(rating) AS n_ratings, coalesce(avg(rating), global_mean) AS mean_rating, global_mean,
       ln(1 + count(rating)) AS log1p_rating_count
FROM movies LEFT JOIN usable_ratings USING (movie_id), overall
GROUP BY movie_id, global_mean
