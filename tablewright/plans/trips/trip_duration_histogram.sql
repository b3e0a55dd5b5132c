-- Each vendor's counts on fifty common bins of log duration.
WITH logs AS (
    SELECT vendor_id, ln(1 + trip_duration) AS x, min(x) OVER () AS low, (max(x) OVER () - low) / 50 AS width
    FROM taxi_trips WHERE trip_duration BETWEEN 1 AND 86399
), counts AS (
    SELECT vendor_id, least(coalesce(floor((x - low) / nullif(width, 0)), 0), 49)::INT AS bin_number, count(*) AS n
    FROM logs GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(50))::INT AS bin_number FROM (SELECT DISTINCT vendor_id, low, width FROM logs)
)
SELECT vendor_id, bin_number, low + bin_number * width AS bin_start, low + (bin_number + 1) * width AS bin_end,
    coalesce(n, 0) AS n_trips
FROM bins LEFT JOIN counts USING (vendor_id, bin_number)
