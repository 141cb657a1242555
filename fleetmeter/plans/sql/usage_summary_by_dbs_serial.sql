-- Usage summary per dealer-system serial at as_of 2026-03-01.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed_by_dbs}},
{{usage_by_dbs}}
SELECT * FROM summary WHERE weighted_avg_usage IS NOT NULL
