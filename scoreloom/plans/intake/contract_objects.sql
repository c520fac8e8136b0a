-- The JSON object of every contract of an accepted request.
-- uses: parsed_requests
WITH granted AS (
    SELECT report_id, customer_id, family, json_extract(history, '$.Contract.' || family || '.GrantedContract') AS node
    FROM parsed_requests, unnest(['Instalments', 'NonInstalments', 'Cards']) AS families(family)
    WHERE error IS NULL
), lists AS (
    SELECT *,
           [item FOR item IN if(json_type(node) = 'ARRAY', node -> '$[*]', [node])
            IF json_type(item) = 'OBJECT'] AS items
    FROM granted
)
SELECT report_id, customer_id, family, generate_subscripts(items, 1) - 1 AS contract_pos, unnest(items) AS contract
FROM lists
