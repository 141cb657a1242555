-- Cleaning variant ordered by meter value: deltas against the previous row by
-- the instant's lowest remaining reading, rates in [0, 24].
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
plausible AS (SELECT * FROM ingested WHERE dbs_serial IS NOT NULL AND smu BETWEEN 1 AND 200000),
seen AS (SELECT dbs_serial, min(reading_ts) AS first_seen_ts FROM plausible GROUP BY dbs_serial),
newest AS (
    SELECT * FROM plausible
    QUALIFY row_number() OVER (PARTITION BY dbs_serial, smu ORDER BY reading_ts DESC, ingest_seq) = 1
),
withm AS (SELECT *, min(smu) OVER (PARTITION BY dbs_serial, reading_ts) AS m FROM newest),
best AS (
    SELECT * FROM withm
    QUALIFY row_number() OVER (PARTITION BY dbs_serial, reading_ts ORDER BY smu DESC, ingest_seq) = 1
),
deltas AS (
    SELECT *, CASE WHEN days_diff <> 0 THEN smu_diff / days_diff::DOUBLE ELSE smu_diff END AS daily_smu
    FROM (
        SELECT *, smu - lag(smu) OVER w AS smu_diff,
               CAST(floor((epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER w)) / 86400000000.0) AS BIGINT) AS days_diff
        FROM best WINDOW w AS (PARTITION BY dbs_serial ORDER BY m, reading_ts)
    ) x
)
SELECT d.ingest_seq, d.serial, d.dbs_serial, d.reading_ts, d.smu, d.smu_unit, d.source,
       d.smu_diff, d.days_diff, d.daily_smu, s.first_seen_ts
FROM deltas d JOIN seen s USING (dbs_serial)
WHERE d.daily_smu BETWEEN 0 AND 24
