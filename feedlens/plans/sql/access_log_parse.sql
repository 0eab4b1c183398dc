WITH matched AS (
    SELECT file_id, line_no, unnest(regexp_extract(
        line,
        '^([^ "]+) [^ "]+ [^ "]+ \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] '
        || '"([^ "]+) ([^ "]+) [^ "]+" (\d{3}) (-|\d{1,18}) "([^"]*)" "([^"]*)"$',
        ['ip', 'logged', 'method', 'path', 'status', 'bytes', 'referrer', 'agent']))
    FROM access_log
)
SELECT file_id, line_no, ip,
       epoch_ms(epoch_ms(try_strptime(logged, '%d/%b/%Y:%H:%M:%S %z'))) AS requested_at,
       method, path, TRY_CAST(status AS INTEGER) AS status, TRY_CAST(bytes AS BIGINT) AS bytes_sent,
       nullif(referrer, '-') AS referrer, agent
FROM matched
WHERE requested_at IS NOT NULL
