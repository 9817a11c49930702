WITH trips AS (
    SELECT *, isfinite(fare_amount) AND isfinite(trip_distance) AND fare_amount > 0 AND trip_distance > 0 AS metered
    FROM taxi_trips
)
SELECT pickup_zip, dropoff_zip, count(*) AS trips, sum(fare_amount) AS total_fare,
    sum(fare_amount) FILTER (metered) / sum(trip_distance) FILTER (metered) AS fare_per_mile
FROM trips
GROUP BY pickup_zip, dropoff_zip
