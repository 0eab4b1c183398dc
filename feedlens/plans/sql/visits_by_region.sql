-- uses: ip_region_lookup
SELECT city, x, y, count(*) AS visits FROM ip_region_lookup WHERE city IS NOT NULL GROUP BY ALL
