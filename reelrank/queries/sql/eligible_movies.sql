SELECT movie_id, title, year, n_ratings, row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS popularity_rank
FROM movies JOIN title_years USING (movie_id) JOIN movie_rating_stats USING (movie_id)
WHERE year >= 1990 AND n_ratings >= 50
