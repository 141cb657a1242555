-- Masked daily rates filled linearly by row position, forward only, at most 10 in a row.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{cleaning}},
{{masked}},
pos AS (
    SELECT *, row_number() OVER (PARTITION BY dbs_serial ORDER BY reading_ts, ingest_seq) AS i FROM masked
),
nb AS (
    SELECT *,
           last_value(CASE WHEN daily_smu IS NOT NULL THEN i END IGNORE NULLS) OVER wb AS p,
           last_value(daily_smu IGNORE NULLS) OVER wb AS vp,
           first_value(CASE WHEN daily_smu IS NOT NULL THEN i END IGNORE NULLS) OVER wa AS q,
           first_value(daily_smu IGNORE NULLS) OVER wa AS vq
    FROM pos
    WINDOW wb AS (PARTITION BY dbs_serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wa AS (PARTITION BY dbs_serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT ingest_seq, dbs_serial, reading_ts, smu,
       CASE WHEN daily_smu IS NOT NULL THEN daily_smu
            WHEN p IS NOT NULL AND i - p <= 10 AND q IS NOT NULL THEN vp + (vq - vp) * (i - p)::DOUBLE / (q - p)::DOUBLE
            WHEN p IS NOT NULL AND i - p <= 10 THEN vp
       END AS daily_smu
FROM nb
