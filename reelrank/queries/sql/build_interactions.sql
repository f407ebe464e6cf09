SELECT * FROM stream_active_interactions QUALIFY count(*) OVER (PARTITION BY movie_id) >= 5
