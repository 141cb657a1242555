-- Every interval between consecutive non-rollback readings with its credited hours.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{intervals}}
SELECT * FROM intervals
