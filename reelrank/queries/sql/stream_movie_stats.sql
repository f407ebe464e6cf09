SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, ln(1 + count(*)) AS log1p_rating_count,
       max(rated_at) AS last_rated_at, count(*) >= 50 AS popular
FROM usable_ratings GROUP BY movie_id
