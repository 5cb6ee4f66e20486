-- cdc key lineage
WITH RECURSIVE renames AS (
    SELECT DISTINCT pos, regexp_extract(topic, '[^.]*\.[^.]*$') AS source_table, before.id AS old_id, after.id AS new_id
    FROM change_events
    WHERE op = 'u' AND before.id <> after.id
), nexts AS (
    SELECT a.pos, a.new_id,
           (SELECT min(b.pos) FROM renames AS b
            WHERE b.source_table = a.source_table AND b.old_id = a.new_id AND b.pos > a.pos) AS next_pos
    FROM renames AS a
), chain(start_pos, cur_pos, hops) AS (
    SELECT pos, pos, 1 FROM renames
    UNION ALL
    SELECT c.start_pos, n.next_pos, c.hops + 1
    FROM chain AS c JOIN nexts AS n ON n.pos = c.cur_pos
    WHERE n.next_pos IS NOT NULL
), ends AS (
    SELECT start_pos, arg_max(cur_pos, hops) AS end_pos, max(hops) AS hops FROM chain GROUP BY start_pos
)
SELECT r.pos, r.source_table, r.old_id, e2.new_id AS final_id, CAST(e.hops AS INTEGER) AS hops
FROM renames AS r JOIN ends AS e ON e.start_pos = r.pos JOIN renames AS e2 ON e2.pos = e.end_pos
