-- Shared prefix: the day-grain cleaning of the four feeds (CTE `clean`).
{{feeds_unrounded}},
mapped AS (
    SELECT 'samples' AS feed, 0 AS rank, * FROM (SELECT ingest_seq, serialnumber AS serial, dbsserialnumber AS dbs_serial,
        sampleddate AS reading_ts,
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS smu,
        sample_meter_units AS smu_unit, 'So' AS source FROM samples_text) s
    UNION ALL SELECT 'inspections', 1, * FROM inspections_feed
    UNION ALL SELECT 'pm', 2, * FROM pm
    UNION ALL SELECT 'daily', 3, ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM (
        SELECT ingest_seq, serial_number AS serial,
               CASE WHEN upper(rtrim(make, ' ')) = 'CAT' THEN '0' || coalesce(serial_number, '') ELSE serial_number END AS dbs_serial,
               smu_reported_time AS reading_ts, smu_value AS smu, 'H' AS smu_unit, 'Bd' AS source
        FROM daily_reports
        WHERE coalesce(upper(rtrim(smu_unit, ' ')) = 'HOURS', false)
          AND coalesce(smu_reported_time BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false)) d
),
day_grain AS (
    SELECT feed, rank, min(ingest_seq) AS ingest_seq,
           regexp_replace(serial, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS serial,
           regexp_replace(dbs_serial, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dbs_serial,
           reading_ts, smu,
           regexp_replace(smu_unit, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS smu_unit,
           regexp_replace(source, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS source
    FROM (SELECT feed, rank, ingest_seq, serial, dbs_serial, CAST(CAST(reading_ts AS DATE) AS TIMESTAMP) AS reading_ts,
                 smu, smu_unit, source FROM mapped) m
    GROUP BY feed, rank, serial, dbs_serial, reading_ts, smu, smu_unit, source
),
plausible AS (SELECT * FROM day_grain WHERE smu BETWEEN 1 AND 200000 AND dbs_serial IS NOT NULL),
seen AS (SELECT dbs_serial, min(reading_ts) AS first_seen_ts FROM plausible GROUP BY dbs_serial),
newest AS (
    SELECT * FROM plausible
    QUALIFY row_number() OVER (PARTITION BY dbs_serial, smu ORDER BY reading_ts DESC, rank, ingest_seq) = 1
),
best AS (
    SELECT * FROM newest
    QUALIFY row_number() OVER (PARTITION BY dbs_serial, reading_ts ORDER BY smu DESC, rank, ingest_seq) = 1
),
deltas AS (
    SELECT *, CASE WHEN days_diff <> 0 THEN smu_diff / days_diff::DOUBLE ELSE smu_diff END AS daily_smu
    FROM (
        SELECT *, smu - lag(smu) OVER w AS smu_diff,
               CAST(floor((epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER w)) / 86400000000.0) AS BIGINT) AS days_diff
        FROM best WINDOW w AS (PARTITION BY dbs_serial ORDER BY reading_ts)
    ) x
),
clean AS (
    SELECT d.feed, d.ingest_seq, d.serial, d.dbs_serial, d.reading_ts, d.smu, d.smu_unit, d.source,
           d.smu_diff, d.days_diff, d.daily_smu, s.first_seen_ts
    FROM deltas d JOIN seen s USING (dbs_serial)
    WHERE d.daily_smu BETWEEN 0 AND 24
)
