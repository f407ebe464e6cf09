WITH detailed AS (
    SELECT movie_id, tmdb_id, coalesce(nullif(d.title, ''), m.title, 'Unknown title') AS display_title,
           release_date, poster_path,
           regexp_replace(coalesce(overview, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS text
    FROM movies m LEFT JOIN movie_links USING (movie_id) LEFT JOIN movie_details d USING (tmdb_id)
)
SELECT movie_id, tmdb_id, display_title,
       CASE WHEN length(release_date) >= 4 THEN left(release_date, 4) END AS year_text,
       CASE WHEN length(text) > 500 THEN left(text, 500) || '...' ELSE text END AS overview,
       'https://img.example/t/p/w342' || nullif(poster_path, '') AS poster_url,
       'https://movies.example/movie/' || tmdb_id AS page_url
FROM detailed
