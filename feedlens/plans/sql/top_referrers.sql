SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, referrer) AS INTEGER) AS referrer_rank,
       referrer, count(*) AS hits
FROM (SELECT string_split(rtrim(line, ' '), ' ')[11] AS referrer FROM access_log)
WHERE referrer <> '"-"'
GROUP BY referrer
QUALIFY referrer_rank <= 5
