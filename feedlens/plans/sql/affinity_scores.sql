-- All scores of a device and feature. `bounds` holds the Wilson lower bounds of five rates.
-- uses: device_feature_totals, feature_sums, feature_priors
WITH counted AS (
    SELECT *, [
        {'k': greatest(ceil(round(rate[2], 9)), 1),
         'n': greatest(ceil(round(rate[1], 9)), ceil(round(rate[2], 9)), 1)}
        FOR rate IN [[device_click_weight, click_weight],
                     [cohort_clicks, all_clicks],
                     [inview_weight, click_weight],
                     [all_inviews, all_clicks],
                     [inview_weight, coalesce(click_weight, 0) + prior]]
    ] AS rates, CAST(1.959963984540054 AS DOUBLE) AS z
    FROM device_feature_totals
    JOIN feature_sums USING (feed, feature_type, feature)
    LEFT JOIN feature_priors ON target_key = feature_type || '_' || feature || '_ck'
), bounded AS (
    SELECT *, [
        (r.k / r.n + z * z / (2 * r.n)
         - z * sqrt(r.k / r.n * (1 - r.k / r.n) / r.n + z * z / (4 * r.n * r.n)))
        / (1 + z * z / r.n)
        FOR r IN rates
    ] AS bounds, click_weight IS NOT NULL AS clicked, inview_weight IS NOT NULL AS exposed
    FROM counted
)
SELECT feed, feature_type, device_id, feature, prior, bounds[4] AS click_rate_bound,
       CASE WHEN clicked THEN bounds[1] / bounds[2] END AS cs,
       CASE WHEN clicked AND exposed THEN bounds[3] / bounds[4] END AS ck,
       (click_weight + 3) / (device_click_weight + 3 * cohort_clicks / all_clicks)
           / (all_clicks / cohort_clicks) AS cs_smooth,
       CASE WHEN NOT exposed THEN NULL
            WHEN clickers = 0 THEN 0
            ELSE (coalesce(click_weight, 0) + 0.1) / inview_weight / bounds[4] END AS ck_smooth,
       CASE WHEN NOT exposed THEN NULL
            WHEN clickers > 0 AND coalesce(click_weight, 0) + prior > 0 THEN bounds[5] / bounds[4]
            ELSE 0 END AS ck_prior
FROM bounded
