SELECT topic, partition_id, msg_offset, msg_time, msg_value
FROM broker_records
QUALIFY max(epoch_ms(msg_time)) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
        >= 1548979200000 - 3 * 86400000
