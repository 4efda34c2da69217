-- How often a positional lag is not the clock lag.
-- uses: location_earlier_rows, location_hourly_rentals
SELECT
    n.location_id,
    lag_size,
    count(earlier_hour) AS compared_rows,
    count(*) FILTER (earlier_hour <> n.datetime - to_hours(lag_size)) AS shifted_rows,
    count(*) FILTER (earlier_count <> coalesce(c.total_count, 0)) AS changed_rows
FROM location_earlier_rows AS n
LEFT JOIN location_hourly_rentals AS c ON c.location_id = n.location_id AND c.datetime = n.datetime - to_hours(lag_size)
GROUP BY 1, 2
