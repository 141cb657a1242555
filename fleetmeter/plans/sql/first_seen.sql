-- Earliest plausible reading per dealer serial, with the row count.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{cleaning}}
SELECT * FROM seen
