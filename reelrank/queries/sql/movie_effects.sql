-- What each movie adds to a prediction, beside the model's intercept and its weights for the two user features.
WITH model AS (
    SELECT coalesce(sum(coef) FILTER (feature = 'intercept'), 0) AS intercept,
           coalesce(sum(coef) FILTER (feature = 'num:global_mean_rating'), 0) AS per_mean,
           coalesce(sum(coef) FILTER (feature = 'num:log1p_rating_count'), 0) AS per_count,
           coalesce(sum(coef) FILTER (feature = 'num:year_norm'), 0) AS per_year,
           coalesce(sum(coef) FILTER (feature = 'user_mean_rating'), 0) AS per_user_mean,
           coalesce(sum(coef) FILTER (feature = 'user_movie_sim'), 0) AS per_sim
    FROM model_weights
),
texts AS (
    SELECT movie_id, sum(weight * coef) AS text_effect
    FROM movie_tfidf JOIN model_weights ON feature = 'genre:' || token GROUP BY movie_id
)
SELECT movie_id, coalesce(text_effect, 0) AS text_effect,
       per_mean * mean_rating + per_count * log1p_rating_count + per_year * year_norm AS numeric_effect,
       intercept, per_user_mean, per_sim
FROM movie_features LEFT JOIN texts USING (movie_id), model
