SELECT row_number() OVER (ORDER BY value DESC) AS place, value * 2 AS doubled
FROM events
WHERE NOT isnan(value) AND value * 2 >= 5
