-- Mean, spread and percentiles of each location's hourly demand.
-- uses: location_hourly_rentals
SELECT
    location_id,
    count(*) AS hour_count,
    avg(total_count) AS mean,
    stddev_samp(total_count) AS std,
    min(total_count) AS min_count,
    quantile_cont(total_count, 0.10) AS p10,
    quantile_cont(total_count, 0.25) AS p25,
    quantile_cont(total_count, 0.50) AS p50,
    quantile_cont(total_count, 0.75) AS p75,
    quantile_cont(total_count, 0.90) AS p90,
    quantile_cont(total_count, 0.95) AS p95,
    quantile_cont(total_count, 0.99) AS p99,
    max(total_count) AS max_count
FROM location_hourly_rentals
GROUP BY location_id
