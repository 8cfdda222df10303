SELECT vendor_name, pickup AS pickup_datetime, dropoff AS dropoff_datetime, trip_duration_minutes, passenger_count,
    trip_distance, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    origin.borough AS pickup_borough, destination.borough AS dropoff_borough, fare_amount, tip_amount, total_amount,
    payment_label AS payment_type, source_file AS _source_file
FROM clean_trips
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
