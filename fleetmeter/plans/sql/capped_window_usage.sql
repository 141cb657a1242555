-- Per machine and window at as_of 2026-03-01: readings, credited hours, capped average.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
windows AS (SELECT * FROM (VALUES (10), (30), (90), (180), (365)) t(n)),
machines AS (SELECT DISTINCT serial FROM flagged),
in_window AS (
    SELECT w.n, f.serial, f.reading_ts, f.smu
    FROM flagged f, windows w
    WHERE NOT f.is_suspicious
      AND f.reading_ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' - to_days(w.n) AND TIMESTAMP '2026-03-01 00:00:00'
),
pairs AS (
    SELECT n, serial, smu, reading_ts, lag(smu) OVER w AS s0, lag(reading_ts) OVER w AS t0
    FROM in_window WINDOW w AS (PARTITION BY n, serial ORDER BY reading_ts)
),
totals AS (
    SELECT n, serial, count(*) AS readings_in_window,
           coalesce(sum(CASE WHEN t0 IS NULL THEN NULL
                             WHEN smu IS NOT NULL AND s0 IS NOT NULL
                             THEN least(greatest(smu - s0, 0.0::DOUBLE),
                                        24.0::DOUBLE * ((epoch_us(reading_ts) - epoch_us(t0)) / 86400000000.0::DOUBLE))
                             ELSE 0.0::DOUBLE END), 0.0) AS total_hours
    FROM pairs GROUP BY n, serial
)
SELECT m.serial, CAST(w.n AS INTEGER) AS window_days, coalesce(t.readings_in_window, 0) AS readings_in_window,
       coalesce(t.total_hours, 0.0)::DOUBLE AS total_hours,
       least(coalesce(t.total_hours, 0.0) / w.n::DOUBLE, 24.0::DOUBLE) AS avg_daily
FROM machines m CROSS JOIN windows w
LEFT JOIN totals t ON t.serial = m.serial AND t.n = w.n
