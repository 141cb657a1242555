-- Credited hours per machine and calendar month of the interval end.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{intervals}}
SELECT serial, CAST(date_trunc('month', end_ts) AS DATE) AS month, sum(credit) AS hours, count(*) AS intervals
FROM intervals GROUP BY ALL
