-- The hourly table after all trips have arrived.
WITH hours AS (
    SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n_trips,
        count(*) FILTER (trip_duration IS NULL) AS n_pending,
        count(*) FILTER (trip_duration NOT BETWEEN 1 AND 86399) AS n_rejected,
        avg(trip_duration) FILTER (trip_duration BETWEEN 1 AND 86399) AS mean_duration
    FROM taxi_trips GROUP BY 1
), weather AS (
    SELECT date_trunc('hour', observed_at) AS hour_start, * FROM weather_hours
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY observed_at) = 1
)
SELECT hours.*, CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    coalesce(weather_event, 'None') AS weather_event
FROM hours LEFT JOIN weather USING (hour_start)
