-- The features of every possible trip.
WITH routes AS (
    SELECT DISTINCT trip_id, CASE WHEN isfinite(total_distance) THEN total_distance END AS total_distance,
        CASE WHEN isfinite(total_travel_time) THEN total_travel_time END AS total_travel_time,
        number_of_steps::DOUBLE AS number_of_steps
    FROM trip_routes
), routed AS (
    SELECT * FROM taxi_trips LEFT JOIN routes USING (trip_id)
), weather AS (
    SELECT date_trunc('hour', observed_at) AS hour_start, weather_event,
        CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
        CASE WHEN isfinite(visibility) THEN visibility END AS visibility,
        CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed,
        CASE WHEN isfinite(precip) THEN precip END AS precip
    FROM weather_hours QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY observed_at) = 1
), filled AS (
    SELECT trip_id, pickup_datetime, trip_duration, weather_event,
        CASE WHEN isfinite(pickup_latitude) THEN radians(pickup_latitude) END AS lat1,
        CASE WHEN isfinite(dropoff_latitude) THEN radians(dropoff_latitude) END AS lat2,
        CASE WHEN isfinite(dropoff_longitude - pickup_longitude)
            THEN radians(dropoff_longitude) - radians(pickup_longitude) END AS turn,
        coalesce(total_distance, median(total_distance) OVER ()) AS total_distance,
        coalesce(total_travel_time, median(total_travel_time) OVER ()) AS total_travel_time,
        coalesce(number_of_steps, median(number_of_steps) OVER ()) AS number_of_steps,
        coalesce(temperature, median(temperature) OVER that_day) AS temperature,
        coalesce(visibility, median(visibility) OVER that_day) AS visibility,
        coalesce(wind_speed, median(wind_speed) OVER that_day) AS wind_speed,
        coalesce(precip, median(precip) OVER that_day) AS precip
    FROM routed LEFT JOIN weather ON hour_start = date_trunc('hour', pickup_datetime)
    WINDOW that_day AS (PARTITION BY pickup_datetime::DATE)
)
SELECT trip_id, hour(pickup_datetime)::INT AS pickup_hour, isodow(pickup_datetime)::INT AS pickup_weekday,
    (pickup_datetime::DATE IN ('2025-01-01', '2025-02-17', '2025-05-01', '2025-06-09'))::INT AS pickup_holiday,
    total_distance, total_travel_time, number_of_steps,
    2 * 6371 * asin(sqrt(sin((lat2 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat2) * sin(turn / 2) ^ 2)) AS haversine_km,
    degrees(atan2(sin(turn) * cos(lat2), cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(turn))) AS direction,
    temperature, visibility, wind_speed, precip, coalesce(weather_event, 'None') AS weather_event,
    ln(1 + trip_duration) AS trip_duration_log
FROM filled
WHERE NOT coalesce(trip_duration NOT BETWEEN 1 AND 86399 OR total_distance / trip_duration * 3.6 > 300, false)
