-- cdc snapshot diff
WITH bounds AS (SELECT min(snapshot_pos) AS s0, max(snapshot_pos) AS s1 FROM table_snapshots),
old AS (SELECT source_table, id, {'id': id, 'user_id': user_id, 'item_id': item_id, 'category_id': category_id, 'behavior': behavior, 'ts': ts} AS img FROM table_snapshots WHERE snapshot_pos = (SELECT s0 FROM bounds)),
new AS (SELECT source_table, id, {'id': id, 'user_id': user_id, 'item_id': item_id, 'category_id': category_id, 'behavior': behavior, 'ts': ts} AS img FROM table_snapshots WHERE snapshot_pos = (SELECT s1 FROM bounds)),
joined AS (
    SELECT coalesce(o.source_table, n.source_table) AS source_table, coalesce(o.id, n.id) AS id,
           o.img AS before, n.img AS after
    FROM old AS o FULL OUTER JOIN new AS n ON o.source_table = n.source_table AND o.id = n.id
)
SELECT source_table, id,
       CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op, before, after
FROM joined
WHERE before IS NULL OR after IS NULL OR before.user_id IS DISTINCT FROM after.user_id OR before.item_id IS DISTINCT FROM after.item_id OR before.category_id IS DISTINCT FROM after.category_id OR before.behavior IS DISTINCT FROM after.behavior OR before.ts IS DISTINCT FROM after.ts
