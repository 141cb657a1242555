-- SHA-256 digest of each ingested reading's six values.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{render}}
SELECT ingest_seq, sha256(txt) AS row_hash FROM rendered
