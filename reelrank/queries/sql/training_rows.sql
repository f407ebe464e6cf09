SELECT user_id, movie_id, rated_at, rating FROM build_interactions SEMI JOIN movies USING (movie_id)
WHERE rating IS NOT NULL
