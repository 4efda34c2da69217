-- Each location's hours with the hour 1, 24 and 168 positions earlier, where there is one.
-- uses: location_chronological_split
SELECT n.*, e.datetime AS earlier_hour, e.total_count AS earlier_count
FROM (SELECT *, unnest([1, 24, 168]) AS lag_size FROM location_chronological_split) AS n
LEFT JOIN location_chronological_split AS e ON e.location_id = n.location_id AND e.row_no = n.row_no - n.lag_size
