-- uses: usable_events
SELECT * REPLACE (
    TRY_CAST(regexp_extract(page_no, '^[0-9]{1,9}$') AS INTEGER) AS page_no,
    TRY_CAST(regexp_extract(pos, '^[0-9]{1,9}$') AS INTEGER) AS pos)
FROM usable_events
