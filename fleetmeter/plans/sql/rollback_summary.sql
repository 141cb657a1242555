-- Per machine with rollbacks: readings, rollbacks, largest drop, newest rollback.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}}
SELECT serial, count(*) AS readings, count(*) FILTER (WHERE is_suspicious) AS rollbacks,
       max(-smu_diff) FILTER (WHERE is_suspicious) AS largest_drop,
       max(reading_ts) FILTER (WHERE is_suspicious) AS last_rollback_ts
FROM flagged GROUP BY serial
HAVING count(*) FILTER (WHERE is_suspicious) > 0
