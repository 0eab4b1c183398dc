-- uses: usable_events
WITH firsts AS (
    SELECT kind, feed, device_id, newsid, count(*) AS log_rows, min(ts) AS first_ts
    FROM usable_events
    GROUP BY ALL
)
SELECT feed, device_id, newsid, click.log_rows AS click_rows, inview.log_rows AS inview_rows,
       click.first_ts - inview.first_ts AS delay_ms
FROM firsts click JOIN firsts inview USING (feed, device_id, newsid)
WHERE click.kind = 'click' AND inview.kind = 'inview'
