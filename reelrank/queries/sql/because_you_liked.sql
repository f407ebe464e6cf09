WITH pairs AS (
    SELECT r.profile, r.rank, l.movie_id AS liked_id, l.rating AS liked_rating, l.preference,
           sum(a.weight * b.weight) AS similarity
    FROM recommend_movies r JOIN liked_movies l ON l.profile = r.profile
         JOIN movie_tfidf a ON a.movie_id = r.movie_id
         JOIN movie_tfidf b ON b.movie_id = l.movie_id AND b.token = a.token
    GROUP BY ALL
),
best AS (
    SELECT pairs.*, title AS liked_title FROM pairs JOIN movies ON movie_id = liked_id
    WHERE round(preference * similarity, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY profile, rank ORDER BY round(preference * similarity, 9) DESC, liked_id) = 1
)
SELECT profile, rank, movie_id, liked_id, liked_title, liked_rating, similarity
FROM recommend_movies LEFT JOIN best USING (profile, rank)
