-- Usage summary at as_of 2026-03-01 from the readings loaded by then.
WITH mr_input AS (SELECT * FROM meter_readings WHERE loaded_at <= TIMESTAMP '2026-03-01 00:00:00'),
{{ingested}},
{{collapsed}},
{{usage}}
SELECT * FROM summary WHERE weighted_avg_usage IS NOT NULL
