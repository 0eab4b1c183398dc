-- uses: click_weights_by_run as interaction_weights, categories_by_run as content_features
-- uses: ranked_scores
WITH favourites AS (SELECT * FROM ranked_scores WHERE metric = 'cs' AND place = 1)
SELECT today.device_id, earlier.feature AS previous_category, earlier.score AS previous_cs,
       today.feature AS current_category, today.score AS current_cs,
       CASE WHEN earlier.feature IS NULL THEN 'new'
            WHEN earlier.feature = today.feature THEN 'same' ELSE 'changed' END AS status
FROM favourites today
LEFT JOIN favourites earlier ON earlier.feed = 'previous' AND earlier.device_id = today.device_id
WHERE today.feed = 'current'
