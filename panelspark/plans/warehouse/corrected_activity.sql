-- The last correction of every usable key in the activity export.
SELECT * REPLACE (if(isnan(crg), NULL, crg) AS crg)
FROM activity_export
WHERE client_nr IS NOT NULL
  AND yearmonth BETWEEN 100001 AND 999912
  AND yearmonth % 100 BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY client_nr, yearmonth ORDER BY row_nr DESC) = 1
