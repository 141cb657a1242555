-- The period report with a missing (not zero) score when no window has a value.
WITH mr_input AS (SELECT * FROM meter_readings),
settings AS (SELECT true AS score_nullable),
{{ingested}},
{{cleaning}},
report_input AS (SELECT * FROM clean WHERE serial IS NOT NULL),
{{report_frame}},
{{span_values}},
{{report}}
SELECT * FROM hashed
