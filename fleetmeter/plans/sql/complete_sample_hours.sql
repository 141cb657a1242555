-- Engine hours of every oil sample: as typed, or on the line between the readings around it.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
{{intervals}},
samples AS (
    SELECT ingest_seq, trim(serialnumber) AS serial, sampleddate,
           CASE WHEN upper(rtrim(sample_meter_units)) = 'H'
                 AND regexp_matches(trim(meterreading), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                 AND trim(meterreading)::DOUBLE BETWEEN 1 AND 200000
                THEN trim(meterreading)::DOUBLE END AS typed
    FROM sos_samples
),
found AS (
    SELECT s.*, CASE WHEN i.end_smu - i.start_smu BETWEEN 0 AND 24 * i.days
                     THEN i.start_smu + (i.end_smu - i.start_smu) * (epoch_us(sampleddate) - epoch_us(start_ts))
                          / (epoch_us(end_ts) - epoch_us(start_ts)) END AS estimate
    FROM samples s LEFT JOIN intervals i
      ON i.serial = s.serial AND i.start_ts <= s.sampleddate AND s.sampleddate < i.end_ts
)
SELECT ingest_seq, serial, sampleddate, coalesce(typed, estimate) AS smu,
       CASE WHEN typed IS NOT NULL THEN 'typed' WHEN estimate IS NOT NULL THEN 'estimated' ELSE 'unknown' END AS origin
FROM found
