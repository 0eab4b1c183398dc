SELECT *, row_number() OVER (ORDER BY row_count DESC, kind, newsid) AS place
FROM (SELECT 'click' AS kind, newsid, count(*) AS row_count FROM click_log GROUP BY newsid
      UNION ALL
      SELECT 'inview', newsid, count(*) FROM inview_log GROUP BY newsid)
WHERE newsid <> ''
