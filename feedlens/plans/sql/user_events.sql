-- uses: usable_events as device_events, device_identity_groups
SELECT device_events.* REPLACE (group_id AS device_id)
FROM device_events JOIN device_identity_groups USING (device_id)
