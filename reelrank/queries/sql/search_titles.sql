SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY movie_id)::INTEGER AS rank, movie_id, title, year
FROM movies JOIN title_years USING (movie_id) JOIN title_searches ON try(regexp_matches(title, search_text, 'i'))
QUALIFY rank <= 20
