-- uses: metadata_lines
SELECT feed, line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS item,
       json_extract_string(item, '$.id') AS newsid
FROM metadata_lines
WHERE newsid <> ''
