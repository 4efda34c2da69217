-- The hours of service that each audited dataset lacks.
-- uses: service_hours, audited_times
SELECT unnest(['weather', 'final_dataset']) AS dataset, datetime FROM service_hours
EXCEPT
SELECT dataset, datetime FROM audited_times
