SELECT 'ratings' AS dataset, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM ratings
UNION ALL SELECT 'movies', count(*), NULL, count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'movie_tags', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM movie_tags
UNION ALL SELECT 'interactions', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM build_interactions
UNION ALL SELECT 'training_rows', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM training_rows
UNION ALL SELECT 'text_weights', count(*), NULL, count(DISTINCT movie_id) FROM movie_tfidf
