-- All warehouse rows, with NaN as null.
SELECT * REPLACE (if(isnan(crg), NULL, crg) AS crg)
FROM client_months
