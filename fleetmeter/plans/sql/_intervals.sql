-- Shared suffix: intervals between consecutive non-rollback readings.
intervals AS (
    SELECT serial, start_ts, end_ts, start_smu, end_smu, days,
           CASE WHEN start_smu IS NOT NULL AND end_smu IS NOT NULL
                THEN least(greatest(end_smu - start_smu, 0.0::DOUBLE), 24.0::DOUBLE * days)
                ELSE 0.0::DOUBLE END AS credit
    FROM (
        SELECT serial,
               lag(reading_ts) OVER w AS start_ts, reading_ts AS end_ts,
               lag(smu) OVER w AS start_smu, smu AS end_smu,
               (epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER w)) / 86400000000.0::DOUBLE AS days
        FROM flagged WHERE NOT is_suspicious
        WINDOW w AS (PARTITION BY serial ORDER BY reading_ts)
    ) p
    WHERE start_ts IS NOT NULL
)
