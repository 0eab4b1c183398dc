-- Rows of both logs that name a device, an item and a time.
SELECT * REPLACE (CAST(ts AS BIGINT) AS ts)
FROM (SELECT 'click' AS kind, * FROM click_log UNION ALL SELECT 'inview', * FROM inview_log)
WHERE device_id <> '' AND newsid <> '' AND regexp_full_match(ts, '[0-9]{1,13}')
