-- Shared part keyed by dealer-system serial: as `collapsed` with the two serials swapped.
deduped AS (
    SELECT * FROM ingested
    WHERE dbs_serial IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dbs_serial, reading_ts, smu ORDER BY ingest_seq) = 1
),
collapsed AS (
    SELECT dbs_serial, reading_ts,
           max(smu) AS smu,
           arg_max(serial, ingest_seq) FILTER (WHERE serial IS NOT NULL) AS serial,
           arg_max(source, ingest_seq) FILTER (WHERE source IS NOT NULL) AS source,
           count(*) AS readings
    FROM deduped
    GROUP BY dbs_serial, reading_ts
),
flagged AS (
    SELECT dbs_serial, serial, smu, reading_ts, source,
           smu - lag(smu) OVER w AS smu_diff,
           (epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER w)) / 86400000000.0::DOUBLE AS time_diff,
           coalesce(smu - lag(smu) OVER w < 0, false) AS is_suspicious
    FROM collapsed
    WINDOW w AS (PARTITION BY dbs_serial ORDER BY reading_ts)
)
