SELECT 'news' AS feed, msg_value AS line
FROM broker_records
WHERE topic = 'news'
QUALIFY max(epoch_ms(msg_time)) OVER (PARTITION BY partition_id ORDER BY msg_offset)
        >= 1548979200000 - 7 * 86400000
