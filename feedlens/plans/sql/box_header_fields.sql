-- uses: box_records
WITH headers AS (
    SELECT DISTINCT file_id, split_part(record, 'data=', 1) AS header
    FROM box_records
    WHERE kind = 'header'
)
SELECT file_id, header, split_part(piece, '=', 1) AS field_key,
       nullif(split_part(arg_max(piece, place), '=', 2), '') AS field_value
FROM (SELECT *, unnest(string_split(header, '&')) AS piece,
             generate_subscripts(string_split(header, '&'), 1) AS place
      FROM headers)
WHERE piece <> ''
GROUP BY ALL
