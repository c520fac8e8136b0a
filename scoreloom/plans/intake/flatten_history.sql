-- uses: parsed_requests
WITH RECURSIVE nodes(report_id, keys, node) AS (
    SELECT report_id, CAST([] AS VARCHAR[]), history FROM parsed_requests WHERE error IS NULL
    UNION ALL
    SELECT report_id, list_append(keys, member.key), member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
)
SELECT report_id,
       array_to_string(keys, '.') AS path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                            WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind,
       $number(node ->> '$') AS value
FROM nodes
WHERE json_type(node) <> 'OBJECT' AND len(keys) > 0
