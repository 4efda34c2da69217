-- The hours of service for which a raw source has nothing.
-- uses: service_hours, all_trips
SELECT unnest(['registered_trips', 'direct_trips', 'weather']) AS table_name, datetime FROM service_hours
EXCEPT
SELECT trip_source || '_trips', date_trunc('hour', datetime) FROM all_trips
EXCEPT
SELECT 'weather', datetime FROM weather
