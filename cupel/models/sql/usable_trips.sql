-- The trips that the fare model trains on or scores.
SELECT pickup_time, dropoff_time, pickup_zip, trip_distance, fare_amount
FROM taxi_trips
WHERE isfinite(fare_amount) AND fare_amount > 0 AND isfinite(trip_distance) AND trip_distance > 0
    AND dropoff_time > pickup_time AND dropoff_time <= pickup_time + INTERVAL 3 HOUR
