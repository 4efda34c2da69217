-- The start of every hour of service.
SELECT unnest(range(TIMESTAMP '2011-01-01', TIMESTAMP '2013-01-01', INTERVAL 1 HOUR)) AS datetime
