WITH kept AS (
    SELECT token, count(*) AS df, sum(tf)::BIGINT AS total_tf FROM movie_token_counts
    GROUP BY token HAVING df >= 5 ORDER BY total_tf DESC, token LIMIT 5000
)
SELECT token, (row_number() OVER (ORDER BY token) - 1)::INTEGER AS term_id, df, total_tf,
       ln((1 + (SELECT count(*) FROM movies)) / (1 + df)) + 1 AS idf
FROM kept
