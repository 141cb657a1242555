-- Shared suffix: plausible readings per dealer serial, newest row per meter
-- value, highest reading per instant (ties: Bd, W, So, others; then arrival),
-- and whole-day deltas in time order.
plausible AS (
    SELECT * FROM ingested WHERE dbs_serial IS NOT NULL AND smu BETWEEN 1 AND 200000
),
newest AS (
    SELECT * FROM plausible
    QUALIFY row_number() OVER (PARTITION BY dbs_serial, smu ORDER BY reading_ts DESC, ingest_seq) = 1
),
best AS (
    SELECT * FROM newest
    QUALIFY row_number() OVER (
        PARTITION BY dbs_serial, reading_ts
        ORDER BY smu DESC,
                 CASE source WHEN 'Bd' THEN 0 WHEN 'W' THEN 1 WHEN 'So' THEN 2 ELSE 3 END,
                 ingest_seq) = 1
),
deltas AS (
    SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source, smu_diff, days_diff,
           CASE WHEN days_diff <> 0 THEN smu_diff / days_diff::DOUBLE ELSE smu_diff END AS daily_smu
    FROM (
        SELECT *, smu - lag(smu) OVER w AS smu_diff,
               CAST(floor((epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER w)) / 86400000000.0) AS BIGINT) AS days_diff
        FROM best WINDOW w AS (PARTITION BY dbs_serial ORDER BY reading_ts)
    ) x
),
seen AS (
    SELECT dbs_serial, min(reading_ts) AS first_seen_ts, count(*) AS readings FROM plausible GROUP BY dbs_serial
),
clean AS (
    SELECT d.*, s.first_seen_ts FROM deltas d JOIN seen s USING (dbs_serial)
    WHERE d.daily_smu BETWEEN 0 AND 24
)
