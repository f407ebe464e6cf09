WITH movies AS (SELECT movie_id, title, genres FROM merge_delivered_catalog),
movie_tags AS (FROM tags_with_deliveries)
SELECT token, CASE WHEN o.df IS NULL THEN 'added' WHEN n.df IS NULL THEN 'dropped' ELSE 'kept' END AS status,
       o.term_id AS old_term_id, n.term_id AS new_term_id, o.df AS old_df, n.df AS new_df, o.idf AS old_idf,
       n.idf AS new_idf, 'genre:' || token IN (SELECT feature FROM model_weights) AS in_model
FROM fit_vocabulary o FULL JOIN $fit_vocabulary n USING (token)
