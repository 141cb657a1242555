-- Intervals whose rise exceeds 24 hours per elapsed day.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{intervals}}
SELECT *, (end_smu - start_smu) - credit AS excess FROM intervals
WHERE start_smu IS NOT NULL AND end_smu IS NOT NULL AND end_smu - start_smu > 24.0::DOUBLE * days
