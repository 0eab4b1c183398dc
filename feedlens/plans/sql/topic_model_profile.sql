-- uses: topic_features as content_features, ranked_scores
SELECT device_id, entry_key, score AS entry_value
FROM ranked_scores
WHERE metric IN ('cs', 'ck') AND (feature_type <> 't1000' OR place <= 500)
