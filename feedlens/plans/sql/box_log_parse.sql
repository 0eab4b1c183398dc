-- uses: box_details, box_header_fields
WITH fielded AS (
    SELECT *, string_split(split_part(detail, ',{', 2), ',') AS fields,
           left(fields[1], 6) AS variant,
           list_transform(fields, lambda field, n: regexp_replace(field, '^' || n || '=', '')) AS v,
           CASE WHEN variant IN ('1=2019', '1=null', '1=qiyi') THEN '' END AS unset
    FROM box_details
    WHERE contains(detail, ',{')
), boxes AS (
    SELECT file_id, header,
           max(field_value) FILTER (field_key = 'clienttype') AS client_type,
           max(field_value) FILTER (field_key = 'macline') AS mac_line,
           max(field_value) FILTER (field_key = 'version') AS version
    FROM box_header_fields
    GROUP BY ALL
)
SELECT file_id, header, detail_no, split_part(detail, ',{', 1) AS package_name,
       CASE variant WHEN '1=2019' THEN v[1] WHEN '1=null' THEN v[5] ELSE unset END AS start_time,
       CASE variant WHEN '1=2019' THEN v[2] WHEN '1=null' THEN v[6] ELSE unset END AS end_time,
       if(variant = '1=qiyi', v[1], unset) AS origin,
       if(variant = '1=qiyi', v[3], unset) AS program_name,
       if(variant = '1=qiyi', v[4], unset) AS total_duration,
       if(variant = '1=qiyi', v[5], unset) AS duration,
       client_type, mac_line, version, '2019-02-01' AS dt
FROM fielded LEFT JOIN boxes USING (file_id, header)
