-- One reading per meter value and instant per dealer serial, with whole-day deltas.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{cleaning}}
SELECT * FROM deltas
