-- Machines whose newest reading at or before 2026-03-01 is more than 30 days old.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
d AS (SELECT * FROM ingested WHERE serial IS NOT NULL AND reading_ts <= TIMESTAMP '2026-03-01 00:00:00'),
l AS (SELECT serial, max(reading_ts) AS last_ts FROM d GROUP BY serial),
s AS (SELECT d.serial, d.source FROM d JOIN l ON d.serial = l.serial AND d.reading_ts = l.last_ts
      WHERE d.source IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY d.serial ORDER BY d.ingest_seq DESC) = 1)
SELECT l.serial, l.last_ts,
       (epoch_us(TIMESTAMP '2026-03-01 00:00:00') - epoch_us(l.last_ts)) / 86400000000.0::DOUBLE AS days_silent,
       s.source AS last_source
FROM l LEFT JOIN s USING (serial)
WHERE l.last_ts < TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 30 DAY
