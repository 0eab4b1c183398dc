-- uses: box_records
WITH grouped AS (
    SELECT file_id, place, if(kind = 'header', split_part(record, 'data=', 2), record) AS detail,
           max(place) FILTER (kind = 'header') OVER (PARTITION BY file_id ORDER BY place) AS opened_at
    FROM box_records
    WHERE kind IN ('header', 'detail')
), last_groups AS (
    SELECT file_id, split_part(record, 'data=', 1) AS header, max(place) AS opened_at
    FROM box_records
    WHERE kind = 'header'
    GROUP BY ALL
)
SELECT file_id, header, row_number() OVER (PARTITION BY file_id, header ORDER BY place) AS detail_no,
       detail
FROM grouped JOIN last_groups USING (file_id, opened_at)
WHERE detail <> ''
