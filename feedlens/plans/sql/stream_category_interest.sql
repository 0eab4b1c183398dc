-- uses: stream_latest_interactions, content_features
SELECT device_id, feature AS category, count(*) AS articles,
       sum(pow(0.99, ceil((1548979200000 - last_ts) / 86400000)) * occurrences) AS click_weight
FROM stream_latest_interactions JOIN content_features USING (newsid)
WHERE kind = 'click' AND feed = 'news' AND feature_type = 'category'
GROUP BY ALL
