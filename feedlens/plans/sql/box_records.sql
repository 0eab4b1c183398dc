SELECT file_id, record,
       row_number() OVER (PARTITION BY file_id ORDER BY line_no, place_in_line) AS place,
       CASE WHEN length(record) <= 10 THEN 'fragment'
            WHEN regexp_matches(record, '^(deviceProp|debugInfo)') THEN 'diagnostic'
            WHEN regexp_matches(record, '^(com|tv|net)') THEN 'detail'
            ELSE 'header' END AS kind
FROM (SELECT file_id, line_no, unnest(records) AS record,
             generate_subscripts(records, 1) AS place_in_line
      FROM (SELECT *, string_split(line, '2019-02-01 ') AS records FROM box_log))
WHERE record <> ''
