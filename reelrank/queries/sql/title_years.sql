WITH years AS (
    SELECT movie_id, try_cast(regexp_extract(title, '\(([0-9]{4})\)[\s\v\x85\pZ]*\z', 1) AS INTEGER) AS year
    FROM movies
)
SELECT movie_id, year,
       coalesce((year - min(year) OVER ()) / nullif(max(year) OVER () - min(year) OVER (), 0), 0.5) AS year_norm
FROM years
