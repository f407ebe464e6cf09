WITH verdicts AS (
    SELECT user_id, movie_id, rating - favg(rating) OVER (PARTITION BY user_id) > 1e-12 AS likes
    FROM stream_latest_ratings SEMI JOIN movies USING (movie_id)
),
counts AS (
    SELECT lists.movie_id, similar_id, count(*) AS n_common, count(*) FILTER (one.likes) AS n_fans,
           count(*) FILTER (one.likes AND other.likes) AS n_both
    FROM similar_movies lists JOIN verdicts one USING (movie_id)
         JOIN verdicts other ON other.user_id = one.user_id AND other.movie_id = similar_id
    GROUP BY ALL
),
rates AS (SELECT movie_id AS similar_id, avg(likes::INTEGER) AS base_rate FROM verdicts GROUP BY ALL)
SELECT movie_id, rank, similar_id, similarity, coalesce(n_common, 0) AS n_common, coalesce(n_fans, 0) AS n_fans,
       coalesce(n_both, 0) AS n_both, base_rate, counts.n_both / nullif(counts.n_fans, 0) / nullif(base_rate, 0) AS lift
FROM similar_movies LEFT JOIN counts USING (movie_id, similar_id) LEFT JOIN rates USING (similar_id)
