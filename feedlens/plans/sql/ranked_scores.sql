-- Each score with its rank among those of its device, feature type and metric.
-- uses: affinity_scores
SELECT feed, feature_type, device_id, feature, metric, score,
       feature_type || '_' || feature || '_' || left(metric, 2) AS entry_key,
       row_number() OVER (PARTITION BY feed, feature_type, device_id, metric
                          ORDER BY round(score, 9) DESC, feature) AS place
FROM affinity_scores UNPIVOT (score FOR metric IN (cs, ck, ck_smooth))
