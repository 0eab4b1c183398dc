-- uses: event_messages
SELECT topic AS kind, device_id, newsid, max(ts) AS last_ts, count(*) AS messages
FROM event_messages
WHERE usable
GROUP BY ALL
