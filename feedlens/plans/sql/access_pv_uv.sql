SELECT count(*) AS pv, count(DISTINCT split_part(line, ' ', 1)) AS uv FROM access_log
