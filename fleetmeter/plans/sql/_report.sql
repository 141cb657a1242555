-- Shared suffix: the usage report over `report_input` (cleaned readings with
-- non-null serial) per (serial, dbs_serial), windows ending at the newest
-- reading E; the window value comes from CTE `window_values`.
pair_latest AS (
    SELECT serial, dbs_serial, max(reading_ts) AS reading_ts,
           arg_max(smu, reading_ts) FILTER (WHERE smu IS NOT NULL) AS smu,
           arg_max(source, reading_ts) FILTER (WHERE source IS NOT NULL) AS source,
           sum(smu_diff) AS sum_diff, min(first_seen_ts) AS first_seen
    FROM report_input GROUP BY serial, dbs_serial
),
longest AS (
    SELECT DISTINCT serial, dbs_serial FROM report_input, anchor
    WHERE reading_ts BETWEEN e - INTERVAL 365 DAY AND e
),
assembled AS (
    SELECT p.serial, p.dbs_serial,
           round_even(v10 * 10, 0) / 10 AS avg_daily_10d,
           round_even(v30 * 10, 0) / 10 AS avg_daily_30d,
           round_even(v90 * 10, 0) / 10 AS avg_daily_90d,
           round_even(v180 * 10, 0) / 10 AS avg_daily_180d,
           round_even(v365 * 10, 0) / 10 AS avg_daily_365d,
           p.smu, p.reading_ts, p.source,
           round_even(CASE WHEN yd <> 0 THEN p.sum_diff / yd::DOUBLE * 365.25 END * 10, 0) / 10 AS avg_yearly_usage
    FROM pair_latest p
    JOIN longest USING (serial, dbs_serial)
    LEFT JOIN window_values v USING (serial, dbs_serial)
    CROSS JOIN LATERAL (SELECT CAST(floor((epoch_us(p.reading_ts) - epoch_us(p.first_seen)) / 86400000000.0) AS BIGINT) AS yd) y
),
scored AS (
    SELECT *, round_even(((((0.0::DOUBLE + coalesce(avg_daily_10d * 0.5::DOUBLE, 0.0::DOUBLE))
                           + coalesce(avg_daily_30d * 0.3::DOUBLE, 0.0::DOUBLE))
                           + coalesce(avg_daily_180d * 0.1::DOUBLE, 0.0::DOUBLE))
                           + coalesce(avg_daily_365d * 0.1::DOUBLE, 0.0::DOUBLE)) * 10, 0) / 10 AS w_raw
    FROM assembled
),
final AS (
    SELECT serial, dbs_serial, avg_daily_10d, avg_daily_30d, avg_daily_90d, avg_daily_180d, avg_daily_365d,
           smu, reading_ts, source, avg_yearly_usage,
           CASE WHEN score_nullable AND avg_daily_10d IS NULL AND avg_daily_30d IS NULL
                     AND avg_daily_180d IS NULL AND avg_daily_365d IS NULL THEN NULL ELSE w_raw END AS weighted_avg_usage
    FROM scored, settings
),
hashed AS (
    SELECT *, sha256(
        coalesce(printf('%.6f', avg_daily_10d), 'nan') || coalesce(printf('%.6f', avg_daily_30d), 'nan')
        || coalesce(printf('%.6f', avg_daily_90d), 'nan') || coalesce(printf('%.6f', avg_daily_180d), 'nan')
        || coalesce(printf('%.6f', avg_daily_365d), 'nan') || coalesce(printf('%.6f', smu), 'nan')
        || coalesce(strftime(reading_ts, '%Y-%m-%d %H:%M:%S')
                    || CASE WHEN epoch_us(reading_ts) % 1000000 <> 0
                            THEN '.' || lpad(CAST(epoch_us(reading_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END, 'None')
        || coalesce(source, 'None') || coalesce(printf('%.6f', avg_yearly_usage), 'nan')
        || coalesce(printf('%.6f', weighted_avg_usage), 'nan')) AS hash
    FROM final
)
