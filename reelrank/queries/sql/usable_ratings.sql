SELECT * FROM ratings WHERE isfinite(rating)
