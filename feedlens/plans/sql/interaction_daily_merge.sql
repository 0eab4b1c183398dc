-- uses: usable_events
SELECT feed, kind, device_id, newsid, max(ts) AS last_ts, min(pday) AS first_pday
FROM usable_events
GROUP BY ALL
