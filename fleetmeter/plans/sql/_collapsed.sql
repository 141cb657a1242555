-- Shared prefix: first arrival per (serial, reading_ts, smu), then one
-- reading per (serial, reading_ts), with rollback flags in time order.
deduped AS (
    SELECT * FROM ingested
    WHERE serial IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial, reading_ts, smu ORDER BY ingest_seq) = 1
),
collapsed AS (
    SELECT serial, reading_ts,
           max(smu) AS smu,
           arg_max(dbs_serial, ingest_seq) FILTER (WHERE dbs_serial IS NOT NULL) AS dbs_serial,
           arg_max(source, ingest_seq) FILTER (WHERE source IS NOT NULL) AS source,
           count(*) AS readings
    FROM deduped
    GROUP BY serial, reading_ts
),
flagged AS (
    SELECT serial, dbs_serial, smu, reading_ts, source,
           smu - lag(smu) OVER w AS smu_diff,
           (epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER w)) / 86400000000.0::DOUBLE AS time_diff,
           coalesce(smu - lag(smu) OVER w < 0, false) AS is_suspicious
    FROM collapsed
    WINDOW w AS (PARTITION BY serial ORDER BY reading_ts)
)
