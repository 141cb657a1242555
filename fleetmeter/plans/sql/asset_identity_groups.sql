-- Serials linked through shared dealer serials (junk '0' excluded), grouped
-- into components named by their smallest serial.
WITH RECURSIVE mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
edges AS (
    SELECT DISTINCT serial, dbs_serial FROM ingested
    WHERE serial IS NOT NULL AND serial <> '' AND dbs_serial IS NOT NULL AND dbs_serial <> '' AND dbs_serial <> '0'
),
reach(serial, label) AS (
    SELECT serial, serial FROM edges
    UNION
    SELECT e2.serial, r.label
    FROM reach r JOIN edges e1 ON e1.serial = r.serial JOIN edges e2 ON e2.dbs_serial = e1.dbs_serial
),
labels AS (SELECT serial, min(label) AS group_id FROM reach GROUP BY serial),
sizes AS (SELECT group_id, count(*) AS serials FROM labels GROUP BY group_id),
dealers AS (SELECT l.group_id, count(DISTINCT e.dbs_serial) AS dbs_serials FROM labels l JOIN edges e USING (serial) GROUP BY l.group_id)
SELECT l.serial, l.group_id, s.serials, d.dbs_serials
FROM labels l JOIN sizes s USING (group_id) JOIN dealers d USING (group_id)
