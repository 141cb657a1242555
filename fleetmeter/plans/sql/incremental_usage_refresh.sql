-- The incrementally maintained usage summary once everything has landed (as_of 2026-03-01).
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{usage}}
SELECT * FROM summary WHERE weighted_avg_usage IS NOT NULL
