-- Each location's hours, numbered and split 80/20 in time order.
-- uses: location_hourly_rentals
SELECT
    location_id,
    datetime,
    total_count,
    row_number() OVER (PARTITION BY location_id ORDER BY datetime) AS row_no,
    if(row_no <= floor(0.8 * count(*) OVER (PARTITION BY location_id)), 'train', 'test') AS split
FROM location_hourly_rentals
