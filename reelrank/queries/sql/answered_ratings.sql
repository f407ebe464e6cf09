SELECT profile, phase, movie_id, arg_max(rating, answer_id) AS rating FROM parse_answers
WHERE status = 'accepted' GROUP BY ALL
