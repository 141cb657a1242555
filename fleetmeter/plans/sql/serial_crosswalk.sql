-- Distinct (serial, dbs_serial) pairs and how many partners each side has.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
pairs AS (
    SELECT serial, dbs_serial, count(*) AS readings, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
    FROM ingested
    WHERE serial IS NOT NULL AND serial <> '' AND dbs_serial IS NOT NULL AND dbs_serial <> ''
    GROUP BY serial, dbs_serial
)
SELECT serial, dbs_serial, readings, first_ts, last_ts,
       count(*) OVER (PARTITION BY serial) AS serial_partners,
       count(*) OVER (PARTITION BY dbs_serial) AS dbs_partners
FROM pairs
