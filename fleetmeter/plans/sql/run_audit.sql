-- Row counts per stage of the production run at as_of 2026-03-01.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{usage}}
SELECT 'read' AS stage, (SELECT count(*) FROM meter_readings) AS rows
UNION ALL SELECT 'ingested', (SELECT count(*) FROM ingested)
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM (
    SELECT 1 FROM ingested QUALIFY row_number() OVER (PARTITION BY serial, reading_ts, smu ORDER BY ingest_seq) = 1))
UNION ALL SELECT 'assets_analysed', (SELECT count(DISTINCT serial) FROM ingested)
UNION ALL SELECT 'assets_kept', (SELECT count(*) FROM summary WHERE weighted_avg_usage IS NOT NULL)
