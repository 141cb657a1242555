-- Days by which all four feeds together are more recent than the maintenance log, per machine.
WITH {{feeds}},
staged AS (
    SELECT 1 AS rank, 'pm' AS feed, * FROM pm
    UNION ALL SELECT 2, 'samples', * FROM samples
    UNION ALL SELECT 3, 'inspections', * FROM inspections_feed
    UNION ALL SELECT 4, 'daily', * FROM daily
),
spelled AS (
    SELECT *, upper(trim(serial)) AS t, regexp_replace(upper(trim(serial)), '^(LOS|0+|[./]+)', '') AS rest
    FROM staged WHERE isfinite(smu) AND trim(serial) <> ''
),
named AS (
    SELECT *, CASE WHEN NOT regexp_matches(t, '^([A-Z]{3}[0-9]{5}|[A-Z]{4}[0-9]{6}|[0-9][A-Z]{2}[0-9]{5})$')
                    AND regexp_matches(rest, '^([A-Z]{3}[0-9]{5}|[A-Z]{4}[0-9]{6}|[0-9][A-Z]{2}[0-9]{5})$')
                   THEN rest ELSE t END AS machine
    FROM spelled
),
newest AS (
    SELECT machine, max(reading_ts) FILTER (WHERE feed = 'pm') AS pm_ts, max(reading_ts) AS last_ts, count(DISTINCT feed) AS feeds
    FROM named GROUP BY machine
)
SELECT w.machine, w.pm_ts, w.last_ts,
       (SELECT arg_min(feed, rank) FROM named n WHERE n.machine = w.machine AND n.reading_ts = w.last_ts) AS last_feed,
       (epoch_us(last_ts) - epoch_us(pm_ts)) / 86400000000.0::DOUBLE AS days_gained, feeds
FROM newest w
