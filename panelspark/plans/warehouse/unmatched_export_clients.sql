SELECT client_nr, min(source) AS only_in
FROM (
    SELECT client_nr, 'applications' AS source FROM application_export
    UNION
    SELECT client_nr, 'activity' FROM activity_export
)
WHERE client_nr IS NOT NULL
GROUP BY client_nr
HAVING count(*) = 1
