-- Daily rates with implausible and far-outlying values nulled.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{cleaning}},
{{masked}}
SELECT * FROM masked
