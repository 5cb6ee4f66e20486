-- events counts per behavior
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
SELECT behavior, count(*) AS events FROM events GROUP BY behavior
