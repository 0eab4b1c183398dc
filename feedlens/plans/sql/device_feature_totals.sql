-- uses: interaction_weights, content_features
SELECT feed, feature_type, device_id, feature,
       sum(weight * occurrences) FILTER (kind = 'click') AS click_weight,
       sum(weight * occurrences) FILTER (kind = 'inview') AS inview_weight,
       sum(click_weight) OVER (PARTITION BY feed, feature_type, device_id) AS device_click_weight
FROM interaction_weights JOIN content_features USING (feed, newsid)
GROUP BY feed, feature_type, device_id, feature
