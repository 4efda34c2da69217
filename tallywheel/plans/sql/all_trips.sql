-- Booked and walk-up trips together.
SELECT 'registered' AS trip_source, * FROM registered_trips
UNION ALL
SELECT 'direct', * FROM direct_trips
