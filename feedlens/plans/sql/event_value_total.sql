SELECT count(*) AS value_count, coalesce(sum(value), 0) AS total FROM events WHERE NOT isnan(value)
