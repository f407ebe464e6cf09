SELECT movie_id, e.n_ratings, count(*) FILTER (rank_model <= 10) AS n_model_lists,
       min(rank_model) FILTER (rank_model <= 10) AS best_rank, avg(pred_rating) FILTER (rank_model <= 10) AS mean_pred,
       n_model_lists / greatest((SELECT count(DISTINCT profile) FROM candidate_rankings), 1) AS reach,
       count(*) FILTER (rank_profile <= 10) AS n_similarity_lists
FROM eligible_movies e LEFT JOIN candidate_rankings USING (movie_id)
GROUP BY movie_id, e.n_ratings
