WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY pickup_time, dropoff_time, trip_distance, fare_amount, pickup_zip, dropoff_zip
    ) AS copy_no
    FROM taxi_trips
)
SELECT pickup_zip,
    CASE WHEN copy_no > 1 THEN 'repeated'
        WHEN (isfinite(fare_amount) AND fare_amount > 0) IS NOT TRUE THEN 'unpaid'
        WHEN (isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE THEN 'no_distance'
        WHEN (dropoff_time > pickup_time) IS NOT TRUE THEN 'bad_times'
        WHEN dropoff_time > pickup_time + INTERVAL 3 HOUR THEN 'meter_left_running'
        ELSE 'sound' END AS finding,
    count(*) AS trips,
    sum(fare_amount) AS total_fare
FROM numbered
GROUP BY ALL
