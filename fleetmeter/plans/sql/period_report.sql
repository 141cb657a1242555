-- The report over the cleaned readings: meter span per observed day per window.
WITH mr_input AS (SELECT * FROM meter_readings),
settings AS (SELECT false AS score_nullable),
{{ingested}},
{{cleaning}},
report_input AS (SELECT * FROM clean WHERE serial IS NOT NULL),
{{report_frame}},
{{span_values}},
{{report}}
SELECT * FROM hashed
