-- The warehouse rows that name a client and a real month.
SELECT *
FROM ${stored_rows}
WHERE client_nr IS NOT NULL
  AND yearmonth BETWEEN 100001 AND 999912
  AND yearmonth % 100 BETWEEN 1 AND 12
