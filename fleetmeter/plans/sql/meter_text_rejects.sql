-- Sample rows passing every keep rule whose meter text is not a plain number.
WITH {{feeds}}
SELECT ingest_seq, serialnumber, sampleddate, meterreading FROM samples_text
WHERE NOT regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
