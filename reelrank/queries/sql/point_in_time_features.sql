WITH votes AS MATERIALIZED (
    SELECT user_id, movie_id, rated_at, rating, floor(rated_at / 86400) AS utc_day
    FROM usable_ratings SEMI JOIN movies USING (movie_id)
),
everyone AS (
    SELECT d.utc_day, avg(rating) AS global_mean
    FROM (SELECT DISTINCT utc_day FROM votes) d JOIN votes h ON h.utc_day < d.utc_day GROUP BY ALL
),
by_movie AS (
    SELECT movie_id, d.utc_day, count(*) AS n, avg(rating) AS mean
    FROM (SELECT DISTINCT movie_id, utc_day FROM votes) d JOIN votes h USING (movie_id)
    WHERE h.utc_day < d.utc_day GROUP BY ALL
),
by_user AS MATERIALIZED (
    SELECT user_id, d.utc_day, count(*) AS n, avg(rating) AS mean
    FROM (SELECT DISTINCT user_id, utc_day FROM votes) d JOIN votes h USING (user_id)
    WHERE h.utc_day < d.utc_day GROUP BY ALL
),
tastes AS MATERIALIZED (
    SELECT user_id, u.utc_day, term_id, sum((rating - mean) * weight) AS total
    FROM by_user u JOIN votes h USING (user_id) JOIN movie_tfidf USING (movie_id)
    WHERE h.utc_day < u.utc_day AND n >= 5 AND rating - mean > 1e-12 GROUP BY ALL
),
lengths AS (SELECT user_id, utc_day, sqrt(sum(total ^ 2)) AS length FROM tastes GROUP BY ALL),
rated AS MATERIALIZED (
    SELECT user_id, utc_day, movie_id, term_id, weight
    FROM (SELECT DISTINCT user_id, utc_day, movie_id FROM votes SEMI JOIN lengths USING (user_id, utc_day))
         JOIN movie_tfidf USING (movie_id)
),
dots AS (
    SELECT user_id, utc_day, movie_id, sum(total * weight) AS dot
    FROM rated JOIN tastes USING (user_id, utc_day, term_id) GROUP BY ALL
)
SELECT user_id, movie_id, rated_at, rating,
       coalesce(m.n, 0) AS n_ratings, coalesce(m.mean, global_mean) AS mean_rating,
       coalesce(u.n, 0) AS n_user_ratings, coalesce(u.mean, global_mean) AS user_mean_rating,
       coalesce(10 * dot / length, 0) AS user_movie_sim
FROM votes LEFT JOIN everyone USING (utc_day) LEFT JOIN by_movie m USING (movie_id, utc_day)
     LEFT JOIN by_user u USING (user_id, utc_day) LEFT JOIN lengths USING (user_id, utc_day)
     LEFT JOIN dots USING (user_id, utc_day, movie_id)
