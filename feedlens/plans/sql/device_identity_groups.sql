WITH RECURSIVE reports AS (
    SELECT device_id, dhid, imei FROM click_log WHERE device_id <> ''
    UNION
    SELECT device_id, dhid, imei FROM inview_log WHERE device_id <> ''
), ids AS (
    SELECT DISTINCT * FROM reports UNPIVOT (id FOR id_kind IN (dhid, imei))
    WHERE id <> 'null' AND trim(id, '0') <> ''
), reachable AS (
    SELECT device_id, device_id AS other FROM reports
    UNION
    SELECT reachable.device_id, far.device_id
    FROM reachable
    JOIN ids near ON near.device_id = reachable.other
    JOIN ids far ON far.id_kind = near.id_kind AND far.id = near.id
)
SELECT device_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY device_id
