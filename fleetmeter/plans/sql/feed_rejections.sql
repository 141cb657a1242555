-- Raw rows per feed under the first keep rule they fail, at as_of 2026-03-01.
WITH {{feeds}},
pm_r AS (
    SELECT CASE
        WHEN NOT coalesce(upper(rtrim(usgcde, ' ')) = 'H', false) THEN 'unit'
        WHEN NOT coalesce(rtrim(eqmfsn, ' ') <> '' AND NOT starts_with(eqmfsn, '.') AND NOT starts_with(eqmfsn, '/')
                          AND NOT starts_with(eqmfsn, '00'), false) THEN 'serial'
        WHEN NOT coalesce(ltdsmu <> 1, false) THEN 'placeholder'
        WHEN NOT coalesce(upper(rtrim(insccd, ' ')) NOT IN ('D', 'V'), false) THEN 'code'
        WHEN NOT coalesce(usgda8 BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false) THEN 'date'
        ELSE 'kept' END AS rule
    FROM pm_usage
),
samples_r AS (
    SELECT CASE
        WHEN NOT coalesce(starts_with(upper(testlist), 'ENG'), false) THEN 'test'
        WHEN NOT coalesce(upper(rtrim(sample_meter_units, ' ')) = 'H', false) THEN 'unit'
        WHEN NOT coalesce(NOT starts_with(upper(serialnumber), 'LOS'), false) THEN 'serial'
        WHEN NOT coalesce(rtrim(meterreading, ' ') <> '', false) THEN 'reading'
        WHEN NOT coalesce(NOT ends_with(upper(rtrim(description, ' ')), 'REAR'), false) THEN 'rear'
        WHEN NOT coalesce(sampleddate BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false) THEN 'date'
        ELSE 'passed' END AS rule
    FROM sos_samples
),
insp_r AS (
    SELECT CASE
        WHEN NOT coalesce(upper(rtrim(smutype, ' ')) = 'HOURS', false) THEN 'unit'
        WHEN NOT coalesce(smu <> 1, false) THEN 'placeholder'
        WHEN NOT coalesce(dateopened BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false) THEN 'date'
        ELSE 'kept' END AS rule
    FROM inspections
),
daily_r AS (
    SELECT CASE
        WHEN NOT coalesce(upper(rtrim(smu_unit, ' ')) = 'HOURS', false) THEN 'unit'
        WHEN NOT coalesce(smu_reported_time BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00', false) THEN 'date'
        ELSE 'passed' END AS rule
    FROM daily_reports
),
rules AS (
    SELECT * FROM (VALUES ('pm', 'unit'), ('pm', 'serial'), ('pm', 'placeholder'), ('pm', 'code'), ('pm', 'date'), ('pm', 'kept'),
        ('samples', 'test'), ('samples', 'unit'), ('samples', 'serial'), ('samples', 'reading'), ('samples', 'rear'),
        ('samples', 'date'), ('samples', 'duplicate'), ('samples', 'kept'),
        ('inspections', 'unit'), ('inspections', 'placeholder'), ('inspections', 'date'), ('inspections', 'kept'),
        ('daily', 'unit'), ('daily', 'date'), ('daily', 'duplicate'), ('daily', 'kept')) t(feed, rule)
),
counts AS (
    SELECT 'pm' AS feed, rule, count(*) AS rows FROM pm_r GROUP BY rule
    UNION ALL SELECT 'samples', rule, count(*) FROM samples_r WHERE rule <> 'passed' GROUP BY rule
    UNION ALL SELECT 'samples', 'duplicate', (SELECT count(*) FROM samples_r WHERE rule = 'passed') - (SELECT count(*) FROM samples)
    UNION ALL SELECT 'samples', 'kept', (SELECT count(*) FROM samples)
    UNION ALL SELECT 'inspections', rule, count(*) FROM insp_r GROUP BY rule
    UNION ALL SELECT 'daily', rule, count(*) FROM daily_r WHERE rule <> 'passed' GROUP BY rule
    UNION ALL SELECT 'daily', 'duplicate', (SELECT count(*) FROM daily_r WHERE rule = 'passed') - (SELECT count(*) FROM daily)
    UNION ALL SELECT 'daily', 'kept', (SELECT count(*) FROM daily)
)
SELECT r.feed, r.rule, coalesce(c.rows, 0)::BIGINT AS rows
FROM rules r LEFT JOIN counts c USING (feed, rule)
