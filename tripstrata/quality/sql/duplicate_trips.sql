SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, count(*) AS row_count,
    count(DISTINCT (
        passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    )) AS variant_count,
    count(DISTINCT source_file) AS file_count, count(*) FILTER (total_amount < 0) AS negative_rows
FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL HAVING row_count > 1
