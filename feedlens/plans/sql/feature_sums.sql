-- uses: device_feature_totals
SELECT feed, feature_type, feature,
       sum(click_weight) AS all_clicks,
       sum(inview_weight) AS all_inviews,
       count(click_weight) AS clickers,
       sum(device_click_weight) FILTER (click_weight IS NOT NULL) AS cohort_clicks
FROM device_feature_totals
GROUP BY ALL
