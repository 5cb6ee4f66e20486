-- events field type report
WITH msg AS (
    SELECT topic, "partition", "offset", try(decode(value)) AS body
    FROM behavior_messages
), parsed AS (
    SELECT topic, "partition", "offset", body
    FROM msg
    WHERE body IS NOT NULL AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
), events AS (
    SELECT topic, "partition", "offset",
           json_extract_string(body, '$."user_id"') AS user_id,
           json_extract_string(body, '$."item_id"') AS item_id,
           json_extract_string(body, '$."category_id"') AS category_id,
           json_extract_string(body, '$."behavior"') AS behavior,
           json_extract_string(body, '$."ts"') AS ts
    FROM parsed
)
, fields AS (
    SELECT unnest(json_keys(body)) AS field, body FROM parsed
)
SELECT field,
       CASE json_type(body, '$."' || field || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS messages,
       field IN ('user_id', 'item_id', 'category_id', 'behavior', 'ts') AS declared
FROM fields
GROUP BY ALL
