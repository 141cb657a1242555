-- Last known reading per machine over first arrivals, rollbacks and late readings included.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
d AS (
    SELECT * FROM ingested WHERE serial IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial, reading_ts, smu ORDER BY ingest_seq) = 1
),
m AS (SELECT serial, max(reading_ts) AS reading_ts FROM d GROUP BY serial),
s AS (SELECT serial, smu FROM d WHERE smu IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY serial ORDER BY reading_ts DESC, smu DESC) = 1),
p AS (SELECT serial, dbs_serial FROM d WHERE dbs_serial IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY serial ORDER BY reading_ts DESC, ingest_seq DESC) = 1),
o AS (SELECT serial, source FROM d WHERE source IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY serial ORDER BY reading_ts DESC, ingest_seq DESC) = 1)
SELECT m.serial, p.dbs_serial, s.smu, m.reading_ts, o.source
FROM m LEFT JOIN s USING (serial) LEFT JOIN p USING (serial) LEFT JOIN o USING (serial)
