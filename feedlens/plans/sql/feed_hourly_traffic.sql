-- uses: usable_events
SELECT feed, strftime(epoch_ms(ts), '%Y-%m-%d') AS event_date,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS event_hour,
       count(*) FILTER (kind = 'inview') AS inview_count,
       count(*) FILTER (kind = 'click') AS click_count,
       count(DISTINCT device_id) AS devices,
       click_count / nullif(inview_count, 0) AS click_rate
FROM (SELECT DISTINCT kind, feed, device_id, newsid, ts FROM usable_events)
GROUP BY feed, event_date, event_hour
