-- Interaction weights as a run on 25 January found them.
-- uses: usable_events
SELECT feed, kind, device_id, newsid,
       pow(0.99, ceil((1548374400000 - max(ts)) / 86400000)) AS weight
FROM usable_events
WHERE pday < '20190125'
GROUP BY feed, kind, device_id, newsid
