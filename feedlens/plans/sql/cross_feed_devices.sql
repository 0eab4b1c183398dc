SELECT device_id FROM click_log WHERE feed = 'news' AND device_id <> ''
INTERSECT
SELECT device_id FROM click_log WHERE feed = 'video'
