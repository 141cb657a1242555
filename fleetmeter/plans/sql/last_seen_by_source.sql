-- Per (serial, source): newest reading time, largest reading then, row count.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
d AS (SELECT * FROM ingested WHERE serial IS NOT NULL),
l AS (SELECT serial, source, max(reading_ts) AS last_ts, count(*) AS readings FROM d GROUP BY serial, source)
SELECT l.serial, l.source, l.last_ts,
       (SELECT max(smu) FROM d WHERE d.serial = l.serial AND d.source IS NOT DISTINCT FROM l.source
                                 AND d.reading_ts = l.last_ts) AS last_smu,
       l.readings
FROM l
