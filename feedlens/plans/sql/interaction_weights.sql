-- uses: usable_events
SELECT feed, kind, device_id, newsid, max(ts) AS last_ts,
       CAST(ceil((1548979200000 - last_ts) / 86400000) AS BIGINT) AS age_days,
       pow(0.99, age_days) AS weight
FROM usable_events
GROUP BY feed, kind, device_id, newsid
