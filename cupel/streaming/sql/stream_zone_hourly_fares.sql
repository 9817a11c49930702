SELECT pickup_zip, date_trunc('hour', pickup_time) AS hour_start, count(*) AS trips, sum(fare_amount) AS total_fare
FROM taxi_trips
WHERE pickup_time IS NOT NULL
GROUP BY pickup_zip, hour_start
