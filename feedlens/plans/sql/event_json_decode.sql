-- uses: event_messages
SELECT topic, partition_id, msg_offset, event IS NULL AS malformed, device_id,
       json_extract_string(event, '$.deviceid') AS install_id, newsid,
       CASE WHEN json_exists(event, '$.imei') THEN coalesce(json_extract_string(event, '$.imei'), 'null')
            WHEN event IS NOT NULL THEN 'unknown' END AS imei,
       strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS event_time
FROM event_messages
