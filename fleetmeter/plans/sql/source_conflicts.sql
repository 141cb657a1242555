-- Instants where one machine has two or more distinct readings.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
d AS (
    SELECT * FROM ingested
    QUALIFY row_number() OVER (PARTITION BY serial, reading_ts, smu ORDER BY ingest_seq) = 1
)
SELECT serial, reading_ts, count(DISTINCT smu) AS "values", count(DISTINCT source) AS sources,
       min(smu) AS min_smu, max(smu) AS max_smu, max(smu) - min(smu) AS spread
FROM d WHERE serial IS NOT NULL AND smu IS NOT NULL
GROUP BY serial, reading_ts HAVING count(DISTINCT smu) >= 2
