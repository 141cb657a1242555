-- ingest_seq values delivered more than once in the daily reports.
SELECT ingest_seq, count(*) AS copies,
       count(DISTINCT (serial_number, make, smu_reported_time, smu_value, smu_unit)) = 1 AS identical
FROM daily_reports GROUP BY ingest_seq HAVING count(*) > 1
