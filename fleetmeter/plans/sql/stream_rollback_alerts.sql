-- Landed readings lower than the newest (then largest) earlier-arrived reading
-- of the same machine not later in meter time. Arrival order: loaded_at, ingest_seq.
WITH r AS (
    SELECT ingest_seq,
           regexp_replace(serial, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS serial,
           reading_ts, CASE WHEN isnan(smu) OR isinf(smu) THEN NULL ELSE smu END AS smu, loaded_at
    FROM meter_readings
),
ok AS (SELECT * FROM r WHERE serial IS NOT NULL AND smu IS NOT NULL),
ref AS (
    SELECT a.ingest_seq, a.serial, a.reading_ts, a.smu,
           arg_max(b.reading_ts, (b.reading_ts, b.smu)) AS prev_ts,
           arg_max(b.smu, (b.reading_ts, b.smu)) AS prev_smu
    FROM ok a JOIN ok b
      ON a.serial = b.serial AND b.reading_ts <= a.reading_ts
     AND (b.loaded_at < a.loaded_at OR (b.loaded_at = a.loaded_at AND b.ingest_seq < a.ingest_seq))
    GROUP BY a.ingest_seq, a.serial, a.reading_ts, a.smu
)
SELECT ingest_seq, serial, reading_ts, smu, prev_ts, prev_smu, prev_smu - smu AS "drop"
FROM ref WHERE smu < prev_smu
