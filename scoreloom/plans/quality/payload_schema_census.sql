-- uses: parsed_requests
WITH RECURSIVE nodes(report_id, received_at, keys, is_member, node) AS (
    SELECT report_id, received_at, CAST([] AS VARCHAR[]), false, document FROM parsed_requests
    UNION ALL
    SELECT report_id, received_at, if(json_type(node) = 'OBJECT', list_append(keys, child.key), keys),
           json_type(node) = 'OBJECT', child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT array_to_string(keys, '.') AS path,
       CASE json_type(node) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string'
                            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS occurrences,
       count(DISTINCT report_id) AS requests,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM nodes
WHERE is_member
GROUP BY ALL
