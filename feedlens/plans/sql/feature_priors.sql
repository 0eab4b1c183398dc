SELECT target_key, max(avg_value) AS prior
FROM feature_prior
WHERE pday = '20190131' AND isfinite(avg_value)
GROUP BY target_key
