SELECT movie_id, title, genres, n_ratings, mean_rating, log1p_rating_count, year, year_norm,
       count(weight)::INTEGER AS n_terms, coalesce(sum(weight), 0) AS weight_sum
FROM movies JOIN movie_rating_stats USING (movie_id) JOIN title_years USING (movie_id)
     LEFT JOIN movie_tfidf USING (movie_id)
GROUP BY ALL
