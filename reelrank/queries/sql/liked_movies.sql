WITH known AS (
    SELECT profile, movie_id, rating, rating - baseline AS margin,
           max(rating - baseline) OVER (PARTITION BY profile) > 1e-12 AS has_favourites
    FROM saved_ratings JOIN profile_readiness USING (profile) SEMI JOIN movies USING (movie_id)
    WHERE reject_reason IS NULL
)
SELECT profile, movie_id, rating, if(has_favourites, margin, rating) AS preference
FROM known WHERE margin > 1e-12 OR NOT has_favourites
