-- Per calendar day: machines covered and working, hours run, share of the covered time.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{intervals}},
days AS (
    SELECT *, unnest(generate_series(date_trunc('day', start_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
    FROM intervals
),
parts AS (
    SELECT d, serial, credit, epoch_us(end_ts) - epoch_us(start_ts) AS whole,
           epoch_us(least(end_ts, d + INTERVAL 1 DAY)) - epoch_us(greatest(start_ts, d)) AS part
    FROM days
),
machines AS (
    SELECT d, serial, sum(credit * part / whole) AS hours, sum(part) / 3600000000.0::DOUBLE AS span
    FROM parts GROUP BY d, serial
)
SELECT d::DATE AS day, count(*) AS machines, count(*) FILTER (WHERE hours > 0) AS working,
       sum(hours) AS hours, sum(hours) / sum(span) AS utilisation
FROM machines GROUP BY d
