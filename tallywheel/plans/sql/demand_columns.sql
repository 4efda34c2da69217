-- The names of the numeric columns of the prepared dataset.
SELECT unnest([
    'total_count', 'hour', 'day_of_month', 'month', 'year', 'week', 'day_of_week', 'is_weekend',
    'temperature_c', 'perceived_temperature_c', 'humidity', 'windspeed_kmh', 'is_holiday'
]) AS column_name
