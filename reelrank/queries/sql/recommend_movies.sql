SELECT profile, rank_model AS rank, movie_id, title, year, n_ratings, tmdb_id, pred_rating
FROM candidate_rankings LEFT JOIN movie_links USING (movie_id) WHERE rank_model <= 10
