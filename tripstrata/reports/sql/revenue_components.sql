WITH charges AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
        unnest([
            'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
            'congestion_surcharge', 'airport_fee', 'district_fee'
        ]) AS charge_name,
        unnest([
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee, district_fee
        ]) AS charge
    FROM (
        SELECT * FROM raw_trips
        UNION ALL BY NAME SELECT * FROM evolved_trips WHERE source_file NOT IN (SELECT source_file FROM raw_trips)
    )
    WHERE fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100 AND passenger_count > 0
        AND NOT isnan(passenger_count + fare_amount + trip_distance) AND pickup_month = substr(source_file, 17, 7)
)
SELECT pickup_month, charge_name, count(*) FILTER (NOT isnan(charge)) AS reported_trips,
    count(*) FILTER (NOT isnan(charge) AND charge <> 0) AS charged_trips,
    round(sum(charge) FILTER (NOT isnan(charge)), 2) AS amount
FROM charges GROUP BY ALL
