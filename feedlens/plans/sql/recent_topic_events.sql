-- uses: event_messages, broker_time_range_read
SELECT 'news' AS feed, topic AS kind, device_id, newsid, ts
FROM event_messages SEMI JOIN broker_time_range_read USING (topic, partition_id, msg_offset)
WHERE usable
