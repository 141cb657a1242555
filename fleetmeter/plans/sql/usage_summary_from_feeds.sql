-- Usage summary at as_of 2026-03-01 from the staged feeds; arrival order is
-- feed position (pm, samples, inspections, daily), then ingest_seq.
WITH {{feeds}},
mr_input AS (
    SELECT 0::HUGEINT * 10000000000000000000 + ingest_seq AS ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM pm
    UNION ALL SELECT 1::HUGEINT * 10000000000000000000 + ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM samples
    UNION ALL SELECT 2::HUGEINT * 10000000000000000000 + ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM inspections_feed
    UNION ALL SELECT 3::HUGEINT * 10000000000000000000 + ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM daily
),
{{ingested}},
{{collapsed}},
{{usage}}
SELECT * FROM summary WHERE weighted_avg_usage IS NOT NULL
