SELECT file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record_text
FROM (SELECT file_id,
             string_split(string_agg(line || chr(10), '' ORDER BY line_no), 'data_log') AS records
      FROM box_log
      GROUP BY file_id)
