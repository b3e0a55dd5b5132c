-- The errors of the routing service's travel time, per vendor.
WITH routes AS (
    SELECT DISTINCT trip_id, CASE WHEN isfinite(total_distance) THEN total_distance END AS total_distance,
        CASE WHEN isfinite(total_travel_time) THEN total_travel_time END AS total_travel_time,
        number_of_steps::DOUBLE AS number_of_steps
    FROM trip_routes
), routed AS (
    SELECT * FROM taxi_trips LEFT JOIN routes USING (trip_id)
), judged AS (
    SELECT vendor_id, trip_duration AS actual, total_travel_time AS predicted, actual - predicted AS residual,
        quantile_cont(residual, 0.25) OVER vendor AS q1, quantile_cont(residual, 0.75) OVER vendor AS q3
    FROM routed WHERE trip_duration >= 0 AND total_travel_time >= 0
    WINDOW vendor AS (PARTITION BY vendor_id)
)
SELECT vendor_id, count(*) AS n, avg(abs(residual)) AS mae, avg(residual ^ 2) AS mse, sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(actual), 0) AS r2, 100 * avg(abs(residual) / nullif(actual, 0)) AS mape,
    count(*) FILTER (actual = 0) AS n_zero, sqrt(avg((ln(1 + actual) - ln(1 + predicted)) ^ 2)) AS rmsle,
    median(abs(residual)) AS median_abs_error, q1 AS residual_q1, median(residual) AS residual_median,
        q3 AS residual_q3,
    count(*) FILTER (residual NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM judged GROUP BY vendor_id, q1, q3
