-- The median duration per pickup hour and weekday.
SELECT hour(pickup_datetime)::INT AS pickup_hour, count(*) AS n_trips,
    median(trip_duration) FILTER (isodow(pickup_datetime) = 1) AS mon,
    median(trip_duration) FILTER (isodow(pickup_datetime) = 2) AS tue,
    median(trip_duration) FILTER (isodow(pickup_datetime) = 3) AS wed,
    median(trip_duration) FILTER (isodow(pickup_datetime) = 4) AS thu,
    median(trip_duration) FILTER (isodow(pickup_datetime) = 5) AS fri,
    median(trip_duration) FILTER (isodow(pickup_datetime) = 6) AS sat,
    median(trip_duration) FILTER (isodow(pickup_datetime) = 7) AS sun
FROM taxi_trips WHERE trip_duration BETWEEN 1 AND 86399 GROUP BY 1
