-- cdc net changes
WITH bounds AS (
    SELECT min(snapshot_pos) AS s0, max(snapshot_pos) AS s1 FROM table_snapshots
), feed AS (
    SELECT DISTINCT regexp_extract(topic, '[^.]*\.[^.]*$') AS source_table, pos, op, before, after
    FROM change_events
    WHERE pos > (SELECT s0 FROM bounds)
      AND pos <= (SELECT s1 FROM bounds)
), start_rows AS (
    SELECT source_table, id, {'id': id, 'user_id': user_id, 'item_id': item_id, 'category_id': category_id, 'behavior': behavior, 'ts': ts} AS img
    FROM table_snapshots WHERE snapshot_pos = (SELECT s0 FROM bounds)
), effects AS (
    SELECT source_table, id, (SELECT s0 FROM bounds) AS pos, -1 AS seq, TRUE AS live, img AS row FROM start_rows
    UNION ALL SELECT source_table, before.id, pos, 0, FALSE, NULL FROM feed WHERE op IN ('u', 'd') AND before.id IS NOT NULL
    UNION ALL SELECT source_table, after.id, pos, 1, TRUE, after FROM feed WHERE op IN ('c', 'u', 'r') AND after.id IS NOT NULL
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_table, id ORDER BY pos DESC, seq DESC) AS n
        FROM effects)
    WHERE n = 1
), final AS (
    SELECT * FROM last WHERE live
)
, touched AS (
    SELECT DISTINCT source_table, id FROM effects WHERE seq >= 0
), states AS (
    SELECT t.source_table, t.id, s.img AS before, CASE WHEN l.live THEN l.row END AS after
    FROM touched AS t
    LEFT JOIN start_rows AS s ON s.source_table = t.source_table AND s.id = t.id
    LEFT JOIN last AS l ON l.source_table = t.source_table AND l.id = t.id
)
SELECT source_table, id,
       CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op,
       before,
       CASE WHEN after IS NOT NULL THEN {'id': id, 'user_id': after.user_id, 'item_id': after.item_id,
            'category_id': after.category_id, 'behavior': after.behavior, 'ts': after.ts} END AS after
FROM states
WHERE (before IS NULL AND after IS NOT NULL) OR (before IS NOT NULL AND after IS NULL)
   OR (before IS NOT NULL AND (before.user_id IS DISTINCT FROM after.user_id OR before.item_id IS DISTINCT FROM after.item_id OR before.category_id IS DISTINCT FROM after.category_id OR before.behavior IS DISTINCT FROM after.behavior OR before.ts IS DISTINCT FROM after.ts))
