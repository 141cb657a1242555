-- Shared prefix: the four feeds mapped to the reading shape at as_of
-- 2026-03-01 (trailing calendar year back to 2025-03-01). Text tests ignore
-- case and trailing spaces; a test on a null fails.
pm AS (
    SELECT ingest_seq,
           CASE WHEN upper(rtrim(eqmfcd, ' ')) = 'AA' AND starts_with(eqmfsn, '0') AND length(rtrim(eqmfsn, ' ')) = 9
                THEN right(rtrim(eqmfsn, ' '), 8) ELSE eqmfsn END AS serial,
           eqmfsn AS dbs_serial, usgda8 AS reading_ts, cursmu AS smu, usgcde AS smu_unit,
           CASE WHEN rtrim(insccd, ' ') = '' THEN 'Pm' ELSE insccd END AS source
    FROM pm_usage
    WHERE coalesce(upper(rtrim(usgcde, ' ')) = 'H', false)
      AND coalesce(rtrim(eqmfsn, ' ') <> '' AND NOT starts_with(eqmfsn, '.') AND NOT starts_with(eqmfsn, '/')
                   AND NOT starts_with(eqmfsn, '00'), false)
      AND coalesce(ltdsmu <> 1, false)
      AND coalesce(upper(rtrim(insccd, ' ')) NOT IN ('D', 'V'), false)
      AND coalesce(usgda8 BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false)
),
samples_kept AS (
    SELECT * FROM sos_samples
    WHERE coalesce(starts_with(upper(testlist), 'ENG'), false)
      AND coalesce(upper(rtrim(sample_meter_units, ' ')) = 'H', false)
      AND coalesce(NOT starts_with(upper(serialnumber), 'LOS'), false)
      AND coalesce(rtrim(meterreading, ' ') <> '', false)
      AND coalesce(NOT ends_with(upper(rtrim(description, ' ')), 'REAR'), false)
      AND coalesce(sampleddate BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false)
),
samples_text AS (
    SELECT *, regexp_replace(meterreading, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM samples_kept
),
samples AS (
    SELECT min(ingest_seq) AS ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source
    FROM (
        SELECT ingest_seq, serialnumber AS serial, dbsserialnumber AS dbs_serial, sampleddate AS reading_ts,
               CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                    THEN CAST(round(TRY_CAST(t AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS smu,
               sample_meter_units AS smu_unit, 'So' AS source
        FROM samples_text
    ) s
    GROUP BY serial, dbs_serial, reading_ts, smu, smu_unit, source
),
inspections_feed AS (
    SELECT ingest_seq, serialnumber AS serial,
           CASE WHEN upper(rtrim(manufacturer, ' ')) = 'CATERPILLAR' THEN '0' || coalesce(serialnumber, '')
                ELSE serialnumber END AS dbs_serial,
           dateopened AS reading_ts, smu, 'H' AS smu_unit, 'Ci' AS source
    FROM inspections
    WHERE coalesce(upper(rtrim(smutype, ' ')) = 'HOURS', false)
      AND coalesce(smu <> 1, false)
      AND coalesce(dateopened BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false)
),
daily AS (
    SELECT min(ingest_seq) AS ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source
    FROM (
        SELECT ingest_seq, serial_number AS serial,
               CASE WHEN upper(rtrim(make, ' ')) = 'CAT' THEN '0' || coalesce(serial_number, '')
                    ELSE serial_number END AS dbs_serial,
               smu_reported_time AS reading_ts, smu_value AS smu, 'H' AS smu_unit, 'Bd' AS source
        FROM daily_reports
        WHERE coalesce(upper(rtrim(smu_unit, ' ')) = 'HOURS', false)
          AND coalesce(smu_reported_time BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false)
    ) d
    GROUP BY serial, dbs_serial, reading_ts, smu, smu_unit, source
)
