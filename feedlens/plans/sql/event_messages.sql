-- The click and exposure messages, with `event` null unless the value is a JSON object.
SELECT topic, partition_id, msg_offset,
       CASE WHEN json_valid(msg_value) AND starts_with(ltrim(msg_value), '{')
            THEN CAST(msg_value AS JSON) END AS event,
       json_extract_string(event, '$.deviceId') AS device_id,
       json_extract_string(event, '$.newsid') AS newsid,
       CASE WHEN regexp_full_match(json_extract_string(event, '$.ts'), '[0-9]{1,13}')
            THEN CAST(json_extract_string(event, '$.ts') AS BIGINT) END AS ts,
       device_id <> '' AND newsid <> '' AND ts IS NOT NULL AS usable
FROM broker_records
WHERE topic IN ('click', 'inview')
