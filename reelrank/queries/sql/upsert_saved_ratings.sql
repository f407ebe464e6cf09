SELECT profile, movie_id, coalesce(n.rating, s.rating) AS rating,
       CASE WHEN s.rating IS NULL THEN 'inserted' WHEN n.rating <> s.rating THEN 'updated' ELSE 'unchanged' END
           AS outcome
FROM saved_ratings s FULL JOIN (SELECT * FROM answered_ratings WHERE phase = 'onboard') n USING (profile, movie_id)
