SELECT profile,
       row_number() OVER (PARTITION BY profile ORDER BY round(pred_rating, 9) DESC, popularity_rank)::INTEGER AS rank,
       movie_id, pred_rating, round(least(greatest(pred_rating, 1), 5), 2) AS display_rating, release_year,
       display_title, overview, poster_url, page_url
FROM unrated_scores JOIN eligible_by_release_date USING (movie_id) JOIN movie_cards USING (movie_id)
QUALIFY rank <= 10
