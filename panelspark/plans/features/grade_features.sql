WITH binned AS (
    SELECT *,
           list_sort(list_distinct(quantile_cont(crg, [0, 0.2, 0.4, 0.6, 0.8, 1]) OVER ()))[2:-2]
               AS edges
    FROM ${current_panel}
)
SELECT client_nr, yearmonth,
       crg * COLUMNS('(.*_trx)') AS 'crg_\1',
       if(crg IS NULL, NULL, len([edge FOR edge IN edges IF edge < crg]))::INT AS crg_bin,
       if(crg_bin = 0, 1, 0) AS crg_binned_low,
       if(crg_bin = 1, 1, 0) AS crg_binned_medium_low,
       if(crg_bin = 2, 1, 0) AS crg_binned_medium_high,
       if(crg_bin >= 3, 1, 0) AS crg_binned_high
FROM binned
