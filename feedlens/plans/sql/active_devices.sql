SELECT feed, device_id FROM click_log WHERE device_id <> ''
UNION
SELECT feed, device_id FROM inview_log WHERE device_id <> ''
