-- Shared suffix: the digest text of each ingested reading (values joined with
-- no separator; 'None' for missing text, 'nan' for a missing number).
rendered AS (
    SELECT ingest_seq,
           coalesce(serial, 'None') || coalesce(dbs_serial, 'None')
           || coalesce(strftime(reading_ts, '%Y-%m-%d %H:%M:%S')
                       || CASE WHEN epoch_us(reading_ts) % 1000000 <> 0
                               THEN '.' || lpad(CAST(epoch_us(reading_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END,
                       'None')
           || coalesce(CAST(smu AS VARCHAR), 'nan') || coalesce(smu_unit, 'None') || coalesce(source, 'None') AS txt
    FROM ingested
)
