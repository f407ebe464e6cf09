SELECT 'positive' AS direction, row_number() OVER (ORDER BY coef DESC, feature DESC)::INTEGER AS rank, feature, coef
FROM publish_model WHERE coef > 0 QUALIFY rank <= 15
UNION ALL
SELECT 'negative', row_number() OVER (ORDER BY coef, feature)::INTEGER AS rank, feature, coef
FROM publish_model WHERE coef < 0 QUALIFY rank <= 15
