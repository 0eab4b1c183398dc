-- uses: video_profile
SELECT device_id, count(*) AS entry_count,
       translate(device_id || chr(9) || string_agg(
           entry_key || ':' || if(entry_key IN ('click_pv_stat', 'inview_pv_stat'),
                                  printf('%.0f', entry_value), printf('%.6f', entry_value)),
           ',' ORDER BY entry_key), chr(13) || chr(10), '  ') AS line
FROM video_profile
GROUP BY device_id
