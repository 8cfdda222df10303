WITH rides AS (
    SELECT source_file,
        CASE WHEN bool_and(new_copies > old_copies) THEN 'added' WHEN bool_and(new_copies < old_copies) THEN 'withdrawn'
            ELSE 'corrected' END AS change_kind,
        concat_ws(',',
            CASE WHEN count(DISTINCT [passenger_count]) > 1 THEN 'passenger_count' END,
            CASE WHEN count(DISTINCT [trip_distance]) > 1 THEN 'trip_distance' END,
            CASE WHEN count(DISTINCT [ratecodeid]) > 1 THEN 'ratecodeid' END,
            CASE WHEN count(DISTINCT [store_and_fwd_flag]) > 1 THEN 'store_and_fwd_flag' END,
            CASE WHEN count(DISTINCT [payment_type]) > 1 THEN 'payment_type' END,
            CASE WHEN count(DISTINCT [fare_amount]) > 1 THEN 'fare_amount' END,
            CASE WHEN count(DISTINCT [extra]) > 1 THEN 'extra' END,
            CASE WHEN count(DISTINCT [mta_tax]) > 1 THEN 'mta_tax' END,
            CASE WHEN count(DISTINCT [tip_amount]) > 1 THEN 'tip_amount' END,
            CASE WHEN count(DISTINCT [tolls_amount]) > 1 THEN 'tolls_amount' END,
            CASE WHEN count(DISTINCT [improvement_surcharge]) > 1 THEN 'improvement_surcharge' END,
            CASE WHEN count(DISTINCT [total_amount]) > 1 THEN 'total_amount' END,
            CASE WHEN count(DISTINCT [congestion_surcharge]) > 1 THEN 'congestion_surcharge' END,
            CASE WHEN count(DISTINCT [airport_fee]) > 1 THEN 'airport_fee' END
        ) AS differing,
        sum((new_copies - old_copies) * total_amount) AS amount
    FROM reissue_changes
    GROUP BY source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
)
SELECT source_file, change_kind, if(change_kind = 'corrected', differing, NULL) AS changed_columns, count(*) AS rides,
    round(sum(amount), 2) AS amount_change
FROM rides GROUP BY ALL
