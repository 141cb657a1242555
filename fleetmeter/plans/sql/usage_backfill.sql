-- The usage summary as of each month start from 2025-04-01 to 2026-03-01.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
latest AS (
    SELECT serial,
           max(reading_ts) AS reading_ts,
           arg_max(smu, reading_ts) FILTER (WHERE smu IS NOT NULL) AS smu,
           arg_max(dbs_serial, reading_ts) FILTER (WHERE dbs_serial IS NOT NULL) AS dbs_serial,
           arg_max(source, reading_ts) FILTER (WHERE source IS NOT NULL) AS source
    FROM flagged GROUP BY serial
),
anchors AS (
    SELECT CAST(d AS TIMESTAMP) AS as_of
    FROM generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) t(d)
),
windows AS (SELECT * FROM (VALUES (10), (30), (90), (180), (365)) t(n)),
in_window AS (
    SELECT a.as_of, w.n, f.serial, f.reading_ts, f.smu
    FROM flagged f, windows w, anchors a
    WHERE NOT f.is_suspicious
      AND f.reading_ts BETWEEN a.as_of - to_days(w.n) AND a.as_of
),
pairs AS (
    SELECT as_of, n, serial, smu, reading_ts, lag(smu) OVER w AS s0, lag(reading_ts) OVER w AS t0
    FROM in_window WINDOW w AS (PARTITION BY as_of, n, serial ORDER BY reading_ts)
),
totals AS (
    SELECT as_of, serial,
           coalesce(sum(credit) FILTER (WHERE n = 10), 0) AS t10,
           coalesce(sum(credit) FILTER (WHERE n = 30), 0) AS t30,
           coalesce(sum(credit) FILTER (WHERE n = 90), 0) AS t90,
           coalesce(sum(credit) FILTER (WHERE n = 180), 0) AS t180,
           coalesce(sum(credit) FILTER (WHERE n = 365), 0) AS t365
    FROM (
        SELECT as_of, n, serial,
               CASE WHEN smu IS NOT NULL AND s0 IS NOT NULL
                    THEN least(greatest(smu - s0, 0.0::DOUBLE),
                               24.0::DOUBLE * ((epoch_us(reading_ts) - epoch_us(t0)) / 86400000000.0::DOUBLE))
                    ELSE 0.0::DOUBLE END AS credit
        FROM pairs WHERE t0 IS NOT NULL
    ) c
    GROUP BY as_of, serial
),
avgs AS (
    SELECT t.as_of, l.serial, l.dbs_serial, l.smu, l.reading_ts, l.source,
           least(t.t10 / 10.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_10d,
           least(t.t30 / 30.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_30d,
           least(t.t90 / 90.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_90d,
           least(t.t180 / 180.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_180d,
           least(t.t365 / 365.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_365d,
           t.t365::DOUBLE AS annual_usage
    FROM latest l JOIN totals t USING (serial)
),
scored AS (
    SELECT *,
           ((CASE WHEN avg_daily_10d > 0 THEN avg_daily_10d * 0.5::DOUBLE ELSE 0.0::DOUBLE END
            + CASE WHEN avg_daily_30d > 0 THEN avg_daily_30d * 0.3::DOUBLE ELSE 0.0::DOUBLE END)
            + CASE WHEN avg_daily_180d > 0 THEN avg_daily_180d * 0.1::DOUBLE ELSE 0.0::DOUBLE END)
            + CASE WHEN avg_daily_365d > 0 THEN avg_daily_365d * 0.1::DOUBLE ELSE 0.0::DOUBLE END AS num,
           ((CASE WHEN avg_daily_10d > 0 THEN 0.5::DOUBLE ELSE 0.0::DOUBLE END
            + CASE WHEN avg_daily_30d > 0 THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END)
            + CASE WHEN avg_daily_180d > 0 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
            + CASE WHEN avg_daily_365d > 0 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END AS den
    FROM avgs
)
SELECT as_of, serial, dbs_serial, smu, reading_ts, source,
       avg_daily_10d, avg_daily_30d, avg_daily_90d, avg_daily_180d, avg_daily_365d,
       annual_usage, num / den AS weighted_avg_usage
FROM scored WHERE den > 0
