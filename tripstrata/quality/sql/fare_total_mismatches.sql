WITH signed AS (
    SELECT vendor_name, pickup_date, list_transform([
        total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount, -improvement_surcharge,
        -congestion_surcharge, -airport_fee
    ], lambda amount: coalesce(amount, 0)) AS amounts
    FROM clean_trips WHERE total_amount IS NOT NULL
)
SELECT vendor_name,
    TRY_CAST(list_sum(list_transform(amounts, lambda amount: round(amount * 100))) AS BIGINT) AS gap_cents,
    count(*) AS total_trips, min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM signed WHERE len(list_filter(amounts, lambda amount: isnan(amount) OR abs(amount) > 1e9)) = 0 AND gap_cents <> 0
GROUP BY 1, 2
