-- The area under the curve is taken from the positive examples' mean rank.
-- uses: last_weeks_weights as interaction_weights, affinity_scores
WITH examples AS (
    SELECT feed, device_id, newsid, bool_or(kind = 'click') AS positive
    FROM usable_events
    WHERE feed = 'news'
    GROUP BY ALL HAVING bool_or(kind = 'inview') AND min(pday) >= '20190125'
), best AS (
    SELECT positive, feature_type, coalesce(max(cs), 0) AS cs, coalesce(max(ck), 0) AS ck,
           coalesce(max(cs_smooth), 0) AS cs_smooth, coalesce(max(ck_smooth), 0) AS ck_smooth
    FROM (
        SELECT unnest(['category', 'secondCate', 'tag', 'from', 'categoryDfrom', 'categoryTag'])
    ) types(feature_type)
    LEFT JOIN examples ON true
    LEFT JOIN content_features USING (feed, newsid, feature_type)
    LEFT JOIN affinity_scores USING (feed, feature_type, device_id, feature)
    GROUP BY device_id, newsid, positive, feature_type
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM best UNPIVOT (score FOR metric IN (cs, ck, cs_smooth, ck_smooth))
    WINDOW by_score AS (PARTITION BY feature_type, metric ORDER BY round(score, 9))
)
SELECT feature_type, metric, count(positive) AS examples, count(*) FILTER (positive) AS positives,
       count(*) FILTER (round(score, 9) > 0) AS scored,
       (avg(mean_rank) FILTER (positive) - (positives + 1) / 2)
           / nullif(count(positive) - positives, 0) AS auc
FROM ranked
GROUP BY feature_type, metric
