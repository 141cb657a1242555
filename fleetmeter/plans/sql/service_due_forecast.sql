-- Days from 2026-03-01 until each machine's next service, 250 hours after the last one.
WITH services AS (
    WITH {{feeds}}
    SELECT trim(serial) AS serial, max(reading_ts) AS last_service_ts FROM pm WHERE source = 'Pm' GROUP BY 1
),
mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{intervals}},
{{usage}},
stretch AS (
    SELECT s.serial, last_service_ts, weighted_avg_usage AS daily_hours, i.*  EXCLUDE (serial),
           greatest(start_ts, last_service_ts) AS a, least(end_ts, TIMESTAMP '2026-03-01 00:00:00') AS b
    FROM services s JOIN summary u USING (serial) JOIN intervals i USING (serial)
    WHERE weighted_avg_usage IS NOT NULL
),
worked AS (
    SELECT serial, last_service_ts, daily_hours, min(start_ts) AS first_ts, max(end_ts) AS last_ts,
           sum(CASE WHEN a < b THEN credit * (epoch_us(b) - epoch_us(a)) / (epoch_us(end_ts) - epoch_us(start_ts)) ELSE 0 END) AS hours
    FROM stretch GROUP BY ALL
),
since AS (
    SELECT serial, last_service_ts, daily_hours, hours + daily_hours / 86400000000.0::DOUBLE * (
        greatest(epoch_us(least(first_ts, TIMESTAMP '2026-03-01 00:00:00')) - epoch_us(last_service_ts), 0)
        + greatest(epoch_us(TIMESTAMP '2026-03-01 00:00:00') - epoch_us(greatest(last_ts, last_service_ts)), 0)) AS hours_since
    FROM worked
)
SELECT serial, last_service_ts, hours_since, daily_hours, (250 - hours_since) / daily_hours AS days_left FROM since
