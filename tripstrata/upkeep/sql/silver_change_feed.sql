WITH signed AS (SELECT *, -1 AS gained FROM first_issues UNION ALL SELECT *, 1 FROM latest_issues)
SELECT vendor_name, pickup AS pickup_datetime, dropoff AS dropoff_datetime, pickup_hour,
    isodow(pickup) - 1 AS pickup_day_of_week, passenger_count, trip_distance, trip_duration_minutes,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, ratecodeid AS ratecode_id,
    store_and_fwd_flag, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, total_amount, payment_label AS payment_type, source_file AS _source_file,
    if(sum(gained) > 0, 'insert', 'delete') AS change_kind, CAST(abs(sum(gained)) AS BIGINT) AS copies
FROM signed WHERE sound AND month_offset = 0 GROUP BY ALL HAVING copies > 0
