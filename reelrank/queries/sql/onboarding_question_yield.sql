SELECT movie_id, title, count(*) FILTER (status = 'accepted') AS n_accepted,
       count(*) FILTER (status = 'skipped') AS n_skipped, count(*) FILTER (status = 'rejected') AS n_rejected,
       count(*) FILTER (status = 'quit') AS n_quit, n_accepted / nullif(n_accepted + n_skipped, 0) AS answer_rate,
       avg(rating) AS mean_answer, max(rating) - min(rating) AS answer_range
FROM parse_answers LEFT JOIN movies USING (movie_id)
WHERE phase = 'onboard' AND status <> 'ignored' GROUP BY movie_id, title
