-- Shared suffix: the usage summary at as_of 2026-03-01 over `flagged`, as
-- CTE `summary`; every window is filtered first and then differenced.
latest AS (
    SELECT serial,
           max(reading_ts) AS reading_ts,
           arg_max(smu, reading_ts) FILTER (WHERE smu IS NOT NULL) AS smu,
           arg_max(dbs_serial, reading_ts) FILTER (WHERE dbs_serial IS NOT NULL) AS dbs_serial,
           arg_max(source, reading_ts) FILTER (WHERE source IS NOT NULL) AS source
    FROM flagged GROUP BY serial
),
windows AS (SELECT * FROM (VALUES (10), (30), (90), (180), (365)) t(n)),
in_window AS (
    SELECT w.n, f.serial, f.reading_ts, f.smu
    FROM flagged f, windows w
    WHERE NOT f.is_suspicious
      AND f.reading_ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' - to_days(w.n) AND TIMESTAMP '2026-03-01 00:00:00'
),
pairs AS (
    SELECT n, serial, smu, reading_ts,
           lag(smu) OVER w AS s0, lag(reading_ts) OVER w AS t0
    FROM in_window
    WINDOW w AS (PARTITION BY n, serial ORDER BY reading_ts)
),
totals AS (
    SELECT serial,
           coalesce(sum(credit) FILTER (WHERE n = 10), 0) AS t10,
           coalesce(sum(credit) FILTER (WHERE n = 30), 0) AS t30,
           coalesce(sum(credit) FILTER (WHERE n = 90), 0) AS t90,
           coalesce(sum(credit) FILTER (WHERE n = 180), 0) AS t180,
           coalesce(sum(credit) FILTER (WHERE n = 365), 0) AS t365
    FROM (
        SELECT n, serial,
               CASE WHEN smu IS NOT NULL AND s0 IS NOT NULL
                    THEN least(greatest(smu - s0, 0.0::DOUBLE),
                               24.0::DOUBLE * ((epoch_us(reading_ts) - epoch_us(t0)) / 86400000000.0::DOUBLE))
                    ELSE 0.0::DOUBLE END AS credit
        FROM pairs WHERE t0 IS NOT NULL
    ) c
    GROUP BY serial
),
avgs AS (
    SELECT l.serial, l.dbs_serial, l.smu, l.reading_ts, l.source,
           least(coalesce(t.t10, 0) / 10.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_10d,
           least(coalesce(t.t30, 0) / 30.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_30d,
           least(coalesce(t.t90, 0) / 90.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_90d,
           least(coalesce(t.t180, 0) / 180.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_180d,
           least(coalesce(t.t365, 0) / 365.0::DOUBLE, 24.0::DOUBLE) AS avg_daily_365d,
           coalesce(t.t365, 0)::DOUBLE AS annual_usage
    FROM latest l LEFT JOIN totals t USING (serial)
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
),
summary AS (
    SELECT serial, dbs_serial, smu, reading_ts, source,
           avg_daily_10d, avg_daily_30d, avg_daily_90d, avg_daily_180d, avg_daily_365d,
           annual_usage, CASE WHEN den > 0 THEN num / den END AS weighted_avg_usage
    FROM scored
)
