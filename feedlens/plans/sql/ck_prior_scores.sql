-- uses: affinity_scores
SELECT feature_type, device_id, feature, prior, ck_prior AS ck
FROM affinity_scores
WHERE feed = 'news' AND ck_prior IS NOT NULL
