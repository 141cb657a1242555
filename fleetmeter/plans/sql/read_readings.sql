-- Every row of the staged reading table, as stored.
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source, loaded_at FROM meter_readings
