WITH referred AS (
    SELECT split_part(line, ' ', 1) AS client, replace(split_part(line, ' ', 11), '"', '') AS url,
           string_split(regexp_extract(url, '^[^?#]*'), '/') AS pieces
    FROM access_log
    WHERE regexp_matches(url, '^https?://')
)
SELECT translate(pieces[3], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       coalesce(pieces[4], '') AS section, count(*) AS hits, count(DISTINCT client) AS visitors
FROM referred
GROUP BY ALL
