-- uses: affinity_scores
SELECT feed, feature_type, device_id, feature, cs FROM affinity_scores WHERE cs IS NOT NULL
