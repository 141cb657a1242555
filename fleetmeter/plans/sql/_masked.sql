-- Shared suffix: daily rates outside [0, 24] nulled, then those beyond 0.95
-- IQR from the dealer serial's exact quartiles.
ranged AS (
    SELECT ingest_seq, dbs_serial, reading_ts, smu,
           CASE WHEN daily_smu BETWEEN 0 AND 24 THEN daily_smu END AS daily_smu
    FROM deltas
),
quartiles AS (
    SELECT dbs_serial, quantile_cont(daily_smu, 0.25) AS q1, quantile_cont(daily_smu, 0.75) AS q3
    FROM ranged WHERE daily_smu IS NOT NULL GROUP BY dbs_serial
),
masked AS (
    SELECT r.ingest_seq, r.dbs_serial, r.reading_ts, r.smu,
           CASE WHEN r.daily_smu > q.q3 + 0.95 * (q.q3 - q.q1) OR r.daily_smu < q.q1 - 0.95 * (q.q3 - q.q1)
                THEN NULL ELSE r.daily_smu END AS daily_smu
    FROM ranged r LEFT JOIN quartiles q USING (dbs_serial)
)
