WITH valid AS (
    SELECT *, if(yearmonth < 201603, 'train', 'test') AS side
    FROM ${keyed_rows}
    WHERE credit_application IN (0, 1)
)
SELECT client_nr, yearmonth, side,
       coalesce(
           COLUMNS('_trx|_balance|crg')::DOUBLE,
           median(COLUMNS('_trx|_balance|crg')::DOUBLE) FILTER (side = 'train') OVER (),
           0
       ),
       credit_application::DOUBLE AS label
FROM valid
