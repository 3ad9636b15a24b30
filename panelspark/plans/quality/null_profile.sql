WITH missing AS (
    SELECT count(*) AS n_cells, count(*) - count(COLUMNS(* EXCLUDE (load_seq, loaded_at)))
    FROM ${stored_rows}
)
SELECT coalesce(name, 'all') AS column_name,
       sum(n_cells)::BIGINT AS n_cells,
       sum(value)::BIGINT AS n_missing,
       sum(value) / nullif(sum(n_cells), 0) AS missing_share
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (n_cells)))
GROUP BY ROLLUP (name)
