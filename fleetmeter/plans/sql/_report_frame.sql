-- Shared part: the report anchor E (newest reading of the input) and the windows.
anchor AS (SELECT max(reading_ts) AS e FROM report_input),
windows AS (SELECT * FROM (VALUES (10), (30), (90), (180), (365)) t(n))
