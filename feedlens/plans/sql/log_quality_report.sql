-- uses: usable_events, accepted_metadata
WITH classified AS (
    SELECT kind, feed, pday, CASE
        WHEN coalesce(device_id, '') = '' OR coalesce(newsid, '') = '' THEN 'missing_id'
        WHEN NOT regexp_full_match(coalesce(ts, ''), '[0-9]{1,13}') THEN 'bad_ts'
        WHEN NOT EXISTS (FROM accepted_metadata item
                         WHERE item.feed = log.feed AND item.newsid = log.newsid) THEN 'unknown_item'
        WHEN NOT EXISTS (FROM usable_events shown
                         WHERE shown.kind = 'inview' AND shown.feed = log.feed
                           AND shown.device_id = log.device_id
                           AND shown.newsid = log.newsid) THEN 'unexposed'
        ELSE 'good' END AS class
    FROM (SELECT 'click' AS kind, * FROM click_log UNION ALL SELECT 'inview', * FROM inview_log) log
)
SELECT kind, feed, pday, count(*) AS total_rows,
       count(*) FILTER (class = 'missing_id') AS missing_id,
       count(*) FILTER (class = 'bad_ts') AS bad_ts,
       count(*) FILTER (class = 'unknown_item') AS unknown_item,
       count(*) FILTER (class = 'unexposed') AS unexposed,
       count(*) FILTER (class = 'good') AS good_rows
FROM classified
GROUP BY ALL
