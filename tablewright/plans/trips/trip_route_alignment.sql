-- Trips and routes side by side.
SELECT coalesce(trips.trip_id, routes.trip_id) AS trip_id,
    CASE WHEN routes.trip_id IS NULL THEN 'trip_only' WHEN trips.trip_id IS NULL THEN 'route_only' ELSE 'both' END
        AS presence,
    pickup_datetime, trip_duration, total_distance, total_travel_time, number_of_steps
FROM taxi_trips trips FULL JOIN (SELECT DISTINCT * FROM trip_routes) routes ON trips.trip_id = routes.trip_id
