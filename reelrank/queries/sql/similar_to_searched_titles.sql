SELECT search_id, movie_id, lists.rank, similar_id, lists.title, similarity
FROM search_titles found JOIN similar_movies lists USING (movie_id) WHERE found.rank = 1
