-- The correlation of every pair of numeric columns.
WITH numbers AS (
    SELECT shopper_id, COLUMNS(* EXCLUDE (shopper_id, education, marital_status, dt_customer))::DOUBLE FROM shoppers
), cells AS (
    SELECT shopper_id, column_name, CASE WHEN isfinite(v) THEN v END AS x
    FROM numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (shopper_id))))
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
        nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS r
    FROM cells a JOIN cells b ON a.shopper_id = b.shopper_id AND a.column_name < b.column_name
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(abs(r), 12) DESC, column_a, column_b)::INT AS strength_rank,
    coalesce(abs(r) > 0.75, false) AS drop_b
FROM pairs
