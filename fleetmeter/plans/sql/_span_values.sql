-- Shared suffix: meter span per observed whole day in each window (null with
-- no rows, zero days, or above 24 hours a day).
window_values AS (
    SELECT serial, dbs_serial,
           max(v) FILTER (WHERE n = 10) AS v10, max(v) FILTER (WHERE n = 30) AS v30,
           max(v) FILTER (WHERE n = 90) AS v90, max(v) FILTER (WHERE n = 180) AS v180,
           max(v) FILTER (WHERE n = 365) AS v365
    FROM (
        SELECT serial, dbs_serial, n,
               CASE WHEN d <> 0 AND (hi - lo) / d::DOUBLE <= 24 THEN (hi - lo) / d::DOUBLE END AS v
        FROM (
            SELECT r.serial, r.dbs_serial, w.n, max(r.smu) AS hi, min(r.smu) AS lo,
                   CAST(floor((epoch_us(max(r.reading_ts)) - epoch_us(min(r.reading_ts))) / 86400000000.0) AS BIGINT) AS d
            FROM report_input r, windows w, anchor a
            WHERE r.reading_ts BETWEEN a.e - to_days(w.n) AND a.e
            GROUP BY r.serial, r.dbs_serial, w.n
        ) g
    ) x
    GROUP BY serial, dbs_serial
)
