SELECT file_id, line_no,
       CASE WHEN regexp_full_match(pieces[1], '[+-]?\d{1,18}') THEN CAST(pieces[1] AS BIGINT) END AS id,
       pieces[2] AS name,
       CASE WHEN regexp_full_match(pieces[3], '[+-]?\d{1,9}') THEN CAST(pieces[3] AS INTEGER) END AS age
FROM (SELECT *, string_split(line, ' ') AS pieces FROM person_lines)
