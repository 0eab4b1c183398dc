-- uses: affinity_scores
SELECT feed, feature_type, device_id, feature, cs_smooth FROM affinity_scores WHERE cs IS NOT NULL
