-- The trips removed by three chained three-sigma checks on a log scale.
WITH routes AS (
    SELECT DISTINCT trip_id, CASE WHEN isfinite(total_distance) THEN total_distance END AS total_distance,
        CASE WHEN isfinite(total_travel_time) THEN total_travel_time END AS total_travel_time,
        number_of_steps::DOUBLE AS number_of_steps
    FROM trip_routes
), routed AS (
    SELECT * FROM taxi_trips LEFT JOIN routes USING (trip_id)
), by_duration AS (
    SELECT trip_id, 1 AS round_number, 'trip_duration' AS feature, trip_duration::DOUBLE AS feature_value,
        avg(ln(1 + trip_duration)) OVER () - 3 * stddev_samp(ln(1 + trip_duration)) OVER () AS lower_bound,
        avg(ln(1 + trip_duration)) OVER () + 3 * stddev_samp(ln(1 + trip_duration)) OVER () AS upper_bound
    FROM routed
    WHERE trip_duration >= 0
    QUALIFY lower_bound < upper_bound AND ln(1 + trip_duration) NOT BETWEEN lower_bound AND upper_bound
), by_distance AS (
    SELECT trip_id, 2 AS round_number, 'total_distance' AS feature, total_distance::DOUBLE AS feature_value,
        avg(ln(1 + total_distance)) OVER () - 3 * stddev_samp(ln(1 + total_distance)) OVER () AS lower_bound,
        avg(ln(1 + total_distance)) OVER () + 3 * stddev_samp(ln(1 + total_distance)) OVER () AS upper_bound
    FROM routed ANTI JOIN by_duration USING (trip_id)
    WHERE total_distance >= 0
    QUALIFY lower_bound < upper_bound AND ln(1 + total_distance) NOT BETWEEN lower_bound AND upper_bound
), by_steps AS (
    SELECT trip_id, 3 AS round_number, 'number_of_steps' AS feature, number_of_steps::DOUBLE AS feature_value,
        avg(ln(1 + number_of_steps)) OVER () - 3 * stddev_samp(ln(1 + number_of_steps)) OVER () AS lower_bound,
        avg(ln(1 + number_of_steps)) OVER () + 3 * stddev_samp(ln(1 + number_of_steps)) OVER () AS upper_bound
    FROM routed ANTI JOIN by_duration USING (trip_id) ANTI JOIN by_distance USING (trip_id)
    WHERE number_of_steps >= 0
    QUALIFY lower_bound < upper_bound AND ln(1 + number_of_steps) NOT BETWEEN lower_bound AND upper_bound
)
SELECT * FROM by_duration UNION ALL SELECT * FROM by_distance UNION ALL SELECT * FROM by_steps
