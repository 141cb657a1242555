-- The oldest report: ratio window usage over the day-grain cleaning, one row
-- per dealer serial (largest smu, ties to the smallest serial).
WITH settings AS (SELECT false AS score_nullable),
{{daily_clean}},
report_input AS (SELECT * FROM clean WHERE serial IS NOT NULL),
{{report_frame}},
{{ratio_values}},
{{report}}
SELECT * FROM hashed
QUALIFY row_number() OVER (PARTITION BY dbs_serial ORDER BY smu DESC NULLS LAST, serial) = 1
