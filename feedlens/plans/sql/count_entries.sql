-- uses: device_pv_stats
SELECT feed, device_id, counted || '_stat' AS entry_key, CAST(items AS DOUBLE) AS entry_value
FROM device_pv_stats UNPIVOT (items FOR counted IN (click_pv, inview_pv))
WHERE items > 0
