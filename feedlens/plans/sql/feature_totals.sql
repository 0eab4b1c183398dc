-- uses: feature_sums, affinity_scores
SELECT DISTINCT feed, feature_type, feature,
       coalesce(all_clicks, 0) AS click_weight,
       coalesce(all_inviews, 0) AS inview_weight,
       clickers,
       coalesce(cohort_clicks, 0) AS cohort_click_weight,
       if(all_clicks + all_inviews IS NULL, 0, scores.click_rate_bound) AS click_rate_bound
FROM feature_sums JOIN affinity_scores scores USING (feed, feature_type, feature)
