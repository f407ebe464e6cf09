SELECT user_id, count(*) AS n_rows, favg(rating) AS user_mean_rating FROM training_rows GROUP BY user_id
