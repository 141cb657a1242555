-- Per machine with two or more readings: its longest gap, the earliest on ties.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}},
gaps AS (
    SELECT serial, lag(reading_ts) OVER w AS gap_start, reading_ts AS gap_end, time_diff AS gap_days
    FROM flagged WINDOW w AS (PARTITION BY serial ORDER BY reading_ts)
),
best AS (
    SELECT * FROM gaps WHERE gap_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial ORDER BY gap_days DESC, gap_start) = 1
)
SELECT b.serial, b.gap_start, b.gap_end, b.gap_days, c.readings
FROM best b JOIN (SELECT serial, count(*) AS readings FROM flagged GROUP BY serial) c USING (serial)
