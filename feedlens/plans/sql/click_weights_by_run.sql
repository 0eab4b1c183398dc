-- News click weights of today's run and of the run a week ago. The run stands in for the feed.
-- uses: usable_events
SELECT run AS feed, kind, device_id, newsid, pow(0.99, ceil((as_of - max(ts)) / 86400000)) AS weight
FROM (SELECT 'current' AS run, 1548979200000 AS as_of, * FROM usable_events
      UNION ALL
      SELECT 'previous', 1548374400000, * FROM usable_events WHERE pday < '20190125') event
WHERE event.feed = 'news' AND kind = 'click'
GROUP BY run, as_of, kind, device_id, newsid
