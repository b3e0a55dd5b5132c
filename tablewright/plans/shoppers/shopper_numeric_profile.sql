-- Count, mean, spread and quartiles of every numeric column.
WITH numbers AS (
    SELECT shopper_id, COLUMNS(* EXCLUDE (shopper_id, education, marital_status, dt_customer))::DOUBLE FROM shoppers
), cells AS (
    SELECT shopper_id, column_name, CASE WHEN isfinite(v) THEN v END AS x
    FROM numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (shopper_id))))
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells GROUP BY column_name
