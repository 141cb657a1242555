-- The staging table: bag union of the four feeds at as_of 2026-03-01.
WITH {{feeds}}
SELECT 'pm' AS feed, * FROM pm
UNION ALL SELECT 'samples', * FROM samples
UNION ALL SELECT 'inspections', * FROM inspections_feed
UNION ALL SELECT 'daily', * FROM daily
