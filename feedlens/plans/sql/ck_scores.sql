-- uses: affinity_scores
SELECT feed, feature_type, device_id, feature, ck FROM affinity_scores WHERE ck IS NOT NULL
