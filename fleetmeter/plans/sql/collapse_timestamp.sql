-- One reading per (serial, reading_ts) after dropping re-sent readings.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}}
SELECT serial, reading_ts, smu, dbs_serial, source, readings FROM collapsed
