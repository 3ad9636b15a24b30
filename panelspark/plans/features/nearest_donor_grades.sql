WITH panel AS ${current_panel},
donors AS (
    SELECT client_nr AS donor_nr, median(volume_debit_trx::DOUBLE) AS place, median(crg) AS grade
    FROM panel
    WHERE crg IS NOT NULL
    GROUP BY client_nr
    HAVING place IS NOT NULL
),
recipients AS (
    SELECT client_nr, median(volume_debit_trx::DOUBLE) AS wanted
    FROM panel
    GROUP BY client_nr
    HAVING count(crg) = 0 AND wanted IS NOT NULL
),
matches AS (
    SELECT client_nr,
           (SELECT donor_nr FROM donors ORDER BY abs(place - wanted), donor_nr LIMIT 1) AS donor_nr
    FROM recipients
)
SELECT client_nr, yearmonth, coalesce(crg, grade) AS crg, donor_nr
FROM panel
LEFT JOIN matches USING (client_nr)
LEFT JOIN donors USING (donor_nr)
