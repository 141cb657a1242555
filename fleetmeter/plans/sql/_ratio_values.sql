-- Shared suffix: summed meter change over summed elapsed days in each window
-- (null when the day sum is 0 or there are no rows; no cap).
window_values AS (
    SELECT serial, dbs_serial,
           max(v) FILTER (WHERE n = 10) AS v10, max(v) FILTER (WHERE n = 30) AS v30,
           max(v) FILTER (WHERE n = 90) AS v90, max(v) FILTER (WHERE n = 180) AS v180,
           max(v) FILTER (WHERE n = 365) AS v365
    FROM (
        SELECT r.serial, r.dbs_serial, w.n,
               CASE WHEN sum(r.days_diff) <> 0 THEN sum(r.smu_diff) / sum(r.days_diff)::DOUBLE END AS v
        FROM report_input r, windows w, anchor a
        WHERE r.reading_ts BETWEEN a.e - to_days(w.n) AND a.e
        GROUP BY r.serial, r.dbs_serial, w.n
    ) x
    GROUP BY serial, dbs_serial
)
