-- Interaction weights with each click scaled by its longest reported play, or else by its silence.
-- uses: usable_events
WITH silences AS (
    SELECT event.*, later.ts - event.ts AS silence_ms,
           event.visit_token IS NOT NULL AND event.ts < max(event.ts)
               OVER (PARTITION BY event.device_id, event.visit_token) AS visit_goes_on
    FROM usable_events event
    ASOF LEFT JOIN usable_events later ON later.device_id = event.device_id AND later.ts > event.ts
), plays AS (
    SELECT device_id, newsid,
           max(if(length_ms > 0, least(played_ms, length_ms), played_ms)) AS played_ms
    FROM play_log WHERE played_ms >= 0 GROUP BY ALL
)
SELECT feed, kind, device_id, newsid,
       max(coalesce(played_ms, if(visit_goes_on, silence_ms, least(silence_ms, 30000))))
           AS watch_ms,
       pow(0.99, ceil((1548979200000 - max(ts)) / 86400000))
           * if(kind = 'click', ln(1 + greatest(watch_ms / 1000, 1)) / ln(31), 1) AS weight
FROM silences LEFT JOIN plays USING (device_id, newsid)
GROUP BY feed, kind, device_id, newsid
