WITH RECURSIVE
-- Every delivered row, first issues as revision 0, with what cleaning would say of it.
judged_rows AS NOT MATERIALIZED (
    SELECT *,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        date_diff('month', CAST(substr(source_file, 17, 7) || '-01' AS DATE), tpep_pickup_datetime) AS month_offset,
        coalesce(
            fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
            AND passenger_count > 0 AND NOT isnan(passenger_count + fare_amount + trip_distance), false
        ) AS sound,
        CASE vendorid
            WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone' ELSE 'Unknown'
        END AS vendor_name,
        CASE payment_type
            WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute'
            WHEN 6 THEN 'Voided' ELSE 'Unknown'
        END AS payment_label,
        hour(pickup) AS pickup_hour,
        CAST(pickup AS DATE) AS pickup_date,
        strftime(pickup, '%Y-%m') AS pickup_month,
        CASE
            WHEN hour(pickup) IN (7, 8, 9) THEN 'Morning Rush' WHEN hour(pickup) IN (11, 12, 13, 14) THEN 'Lunch'
            WHEN hour(pickup) IN (17, 18, 19) THEN 'Evening Rush' WHEN hour(pickup) >= 20 THEN 'Late Night'
            ELSE 'Off Peak'
        END AS time_period,
        (epoch_us(dropoff) - epoch_us(pickup)) / 6e7 AS minutes,
        round_even((epoch_us(dropoff) - epoch_us(pickup)) / 6e5, 0) / 100 AS trip_duration_minutes
    FROM (SELECT *, CAST(0 AS BIGINT) AS revision FROM raw_trips UNION ALL BY NAME SELECT * FROM reissued_trips)
),
first_issues AS NOT MATERIALIZED (SELECT * FROM judged_rows WHERE revision = 0),
latest_issues AS NOT MATERIALIZED (
    SELECT * FROM judged_rows QUALIFY revision = max(revision) OVER (PARTITION BY source_file)
),
clean_trips AS NOT MATERIALIZED (SELECT * FROM first_issues WHERE sound AND month_offset = 0),
reissue_changes AS (
    SELECT source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
        ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
        count(*) FILTER (revision = 0) AS old_copies, count(*) FILTER (revision > 0) AS new_copies
    FROM (SELECT * FROM first_issues UNION ALL SELECT * FROM latest_issues)
    WHERE source_file IN (SELECT source_file FROM reissued_trips)
    GROUP BY ALL HAVING old_copies <> new_copies
),
file_counts AS (
    SELECT source_file,
        count(*) AS raw_rows,
        count(*) FILTER (sound AND month_offset = 0) AS clean_rows,
        sum(total_amount) AS raw_amount,
        sum(total_amount) FILTER (sound AND month_offset = 0) AS clean_amount,
        max(pickup) AS latest_pickup,
        row_number() OVER (ORDER BY source_file) AS load_no,
        source_file = max(source_file) OVER () AS is_latest
    FROM first_issues GROUP BY source_file
),
rejections AS NOT MATERIALIZED (
    SELECT *, list_filter([
        CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'fare_missing'
            WHEN fare_amount <= 0 THEN 'fare_not_positive' WHEN fare_amount > 500 THEN 'fare_too_high' END,
        CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'distance_missing'
            WHEN trip_distance <= 0 THEN 'distance_not_positive' WHEN trip_distance > 100 THEN 'distance_too_long' END,
        CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 'passengers_missing'
            WHEN passenger_count <= 0 THEN 'passengers_not_positive' END,
        CASE WHEN pickup IS NULL THEN 'pickup_missing' WHEN month_offset <> 0 THEN 'pickup_outside_month' END
    ], lambda reason: reason IS NOT NULL) AS reason_list
    FROM first_issues
),
-- All figures for the keys of all four summaries. Means are in hundredths, so that an exact half stays one.
summary_means AS (
    SELECT
        CASE WHEN grouping(pickup_hour) = 0 THEN 'trips_by_hour'
            WHEN grouping(payment_label) = 0 THEN 'trips_by_payment'
            WHEN grouping(vendor_name) = 0 THEN 'vendor_summary' ELSE 'daily_summary' END AS gold_table,
        concat(pickup_hour, payment_label, vendor_name, pickup_date) AS group_key,
        pickup_hour, pickup_date,
        any_value(time_period) AS time_period,
        count(*) AS total_trips,
        round(sum(total_amount), 2) AS total_revenue,
        avg(round(fare_amount * 100, 6)) AS fare,
        avg(round(trip_distance * 100, 6)) AS distance,
        avg(round(tip_amount * 100, 6)) AS tip,
        avg(round(trip_duration_minutes * 100)) AS duration
    FROM clean_trips GROUP BY GROUPING SETS (pickup_hour, payment_label, vendor_name, pickup_date)
),
gold_rows AS (
    SELECT gold_table, group_key, total_trips,
        if(gold_table IN ('trips_by_payment', 'daily_summary'), total_revenue, NULL) AS total_revenue,
        if(gold_table <> 'trips_by_payment', round(fare) / 100, NULL) AS avg_fare,
        if(gold_table <> 'trips_by_payment', round(distance) / 100, NULL) AS avg_distance,
        if(gold_table = 'trips_by_payment', round(tip) / 100, NULL) AS avg_tip,
        if(gold_table = 'vendor_summary', round(duration) / 100, NULL) AS avg_duration_minutes,
        pickup_hour, pickup_date, time_period,
        round(100e0 * total_trips / sum(total_trips) OVER (PARTITION BY gold_table), 2) AS trip_share,
        coalesce(pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-10-31', true) AS reportable
    FROM summary_means
),
listings AS (
    SELECT *, regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet') AS is_monthly
    FROM landing_files
),
-- Every snapshot (the tip) with itself and each of its ancestors.
ancestry (tip, snapshot_id, parent_snapshot_id) AS (
    SELECT snapshot_id, snapshot_id, parent_snapshot_id FROM table_snapshots
    UNION
    SELECT a.tip, s.snapshot_id, s.parent_snapshot_id
    FROM ancestry a JOIN table_snapshots s ON s.snapshot_id = a.parent_snapshot_id
),
live_entries AS (
    SELECT tip, e.* FROM ancestry JOIN manifest_entries e USING (snapshot_id)
    QUALIFY entry_status = 'added' AND NOT bool_or(entry_status = 'deleted') OVER (PARTITION BY tip, file_path)
)
