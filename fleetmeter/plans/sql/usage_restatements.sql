-- Machines whose usage figures for 2026-03-01 changed through readings loaded after that.
WITH published AS (
    WITH mr_input AS (SELECT * FROM meter_readings WHERE loaded_at <= TIMESTAMP '2026-03-01 00:00:00'),
    {{ingested}},
    {{collapsed}},
    {{usage}}
    SELECT serial, annual_usage, weighted_avg_usage FROM summary WHERE weighted_avg_usage IS NOT NULL
),
now AS (
    WITH mr_input AS (SELECT * FROM meter_readings),
    {{ingested}},
    {{collapsed}},
    {{usage}}
    SELECT serial, annual_usage, weighted_avg_usage FROM summary WHERE weighted_avg_usage IS NOT NULL
)
SELECT serial, p.annual_usage AS published_annual, n.annual_usage AS current_annual,
       p.weighted_avg_usage AS published_score, n.weighted_avg_usage AS current_score,
       (SELECT count(*) FROM meter_readings m
        WHERE trim(m.serial) = serial_of AND reading_ts <= TIMESTAMP '2026-03-01 00:00:00'
          AND loaded_at > TIMESTAMP '2026-03-01 00:00:00') AS late_readings
FROM (SELECT coalesce(p.serial, n.serial) AS serial, coalesce(p.serial, n.serial) AS serial_of, p, n
      FROM published p FULL JOIN now n ON p.serial = n.serial)
WHERE p.serial IS NULL OR n.serial IS NULL OR abs(p.annual_usage - n.annual_usage) > 0.05
   OR abs(p.weighted_avg_usage - n.weighted_avg_usage) > 0.05
