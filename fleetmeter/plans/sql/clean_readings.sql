-- Whole-day deltas with rates in [0, 24] and each dealer serial's first-seen time.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{cleaning}}
SELECT * FROM clean
