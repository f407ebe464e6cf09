SELECT user_id, movie_id, merged.rating, merged.rated_at,
       CASE WHEN earlier.rating IS NULL THEN 'inserted'
            WHEN earlier.rating <> merged.rating OR earlier.rated_at <> merged.rated_at THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (WITH ratings AS (FROM ratings_with_deliveries) FROM $stream_latest_ratings) merged
     LEFT JOIN stream_latest_ratings earlier USING (user_id, movie_id)
