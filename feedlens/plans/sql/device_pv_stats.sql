-- uses: usable_events
SELECT feed, device_id,
       count(DISTINCT newsid) FILTER (kind = 'click') AS click_pv,
       count(DISTINCT newsid) FILTER (kind = 'inview') AS inview_pv
FROM usable_events
GROUP BY feed, device_id
