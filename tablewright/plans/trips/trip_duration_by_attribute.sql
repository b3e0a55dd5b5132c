-- Box-plot figures of duration for each value of five attributes.
WITH trips AS (
    SELECT trip_duration::DOUBLE AS x, vendor_id::VARCHAR AS vendor_id, store_and_fwd_flag,
        hour(pickup_datetime)::VARCHAR AS pickup_hour, isodow(pickup_datetime)::VARCHAR AS pickup_weekday,
        (pickup_datetime::DATE IN ('2025-01-01', '2025-02-17', '2025-05-01', '2025-06-09'))::INT::VARCHAR
            AS pickup_holiday
    FROM taxi_trips WHERE trip_duration BETWEEN 1 AND 86399
), cells AS (
    UNPIVOT trips ON COLUMNS(* EXCLUDE (x)) INTO NAME attribute VALUE attribute_value
), fenced AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, median(x) OVER box AS median,
        quantile_cont(x, 0.75) OVER box AS q3,
        x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells WINDOW box AS (PARTITION BY attribute, attribute_value)
)
SELECT attribute, attribute_value, count(*) AS n, avg(x) AS mean, q1, median, q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
