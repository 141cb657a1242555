-- Machines left out of the usage summary at as_of 2026-03-01, with the reason.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{usage}}
SELECT s.serial,
       CASE WHEN coalesce(c.n, 0) < 2 THEN 'few_readings' ELSE 'idle' END AS reason,
       coalesce(c.n, 0) AS readings_in_year
FROM summary s
LEFT JOIN (
    SELECT serial, count(*) AS n FROM flagged
    WHERE NOT is_suspicious
      AND reading_ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 365 DAY AND TIMESTAMP '2026-03-01 00:00:00'
    GROUP BY serial
) c USING (serial)
WHERE s.weighted_avg_usage IS NULL
