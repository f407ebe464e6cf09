WITH catalog AS (
    SELECT DISTINCT ON (movie_id) movie_id, title, genres
    FROM (FROM movies UNION ALL BY NAME SELECT * FROM ingest_movies_csv WHERE valid)
    ORDER BY record_id DESC NULLS LAST
),
links AS (
    SELECT DISTINCT ON (movie_id) movie_id, tmdb_id
    FROM (FROM movie_links UNION ALL BY NAME SELECT * FROM ingest_links_csv WHERE tmdb_id IS NOT NULL)
    ORDER BY record_id DESC NULLS LAST
)
SELECT movie_id, catalog.title, catalog.genres, links.tmdb_id,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN (catalog.title, catalog.genres, links.tmdb_id) IS DISTINCT FROM (m.title, m.genres, l.tmdb_id)
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM catalog LEFT JOIN links USING (movie_id) LEFT JOIN movies m USING (movie_id)
     LEFT JOIN movie_links l USING (movie_id)
