SELECT profile, rank_profile AS rank, movie_id, title, year, n_ratings, sim_to_profile
FROM candidate_rankings WHERE rank_profile <= 20
