SELECT 'notebook_preview' AS task, least(count(*), 10) AS row_count, NULL::DOUBLE AS fare_sum FROM taxi_trips
UNION ALL SELECT 'main_preview', least(count(*), 5), NULL FROM taxi_trips
UNION ALL SELECT 'sample_trips', count(*), sum(fare_amount) FROM taxi_trips
UNION ALL SELECT 'sample_zones', count(*), sum(total_fare) FROM ({{zone_fare_totals}})
