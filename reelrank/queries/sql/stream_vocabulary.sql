SELECT * FROM fit_vocabulary
