-- Hourly demand with calendar columns.
-- uses: hourly_rentals
SELECT
    datetime,
    total_count,
    hour(datetime)::INT AS hour,
    day(datetime)::INT AS day_of_month,
    month(datetime)::INT AS month,
    year(datetime)::INT AS year,
    week(datetime)::INT AS week,
    (isodow(datetime) - 1)::INT AS day_of_week,
    isodow(datetime) >= 6 AS is_weekend
FROM hourly_rentals
