-- uses: contract_objects, contracts_table
WITH lists AS (
    SELECT report_id, family, contract_pos, contract -> 'Profiles' AS node,
           [item FOR item IN if(json_type(node) = 'ARRAY', node -> '$[*]', [node])
            IF json_type(item) = 'OBJECT'] AS items
    FROM contract_objects
), objects AS (
    SELECT report_id, family, contract_pos, generate_subscripts(items, 1) - 1 AS profile_pos, unnest(items) AS profile
    FROM lists
)
SELECT report_id, family, contract_pos, CAST(profile_pos AS INTEGER) AS profile_pos, contract_key,
       $month(year_text || '-' || month_text) AS month,
       $number(profile ->> 'Status') AS status,
       $json_text(profile -> 'Default') AS default_flag,
       $number(profile ->> 'ResidualAmount') AS residual_amount,
       $number(profile ->> 'Utilization') AS utilization,
       $number(profile ->> 'Granted') AS granted,
       $number(profile ->> 'GuarantedAmount') AS guaranteed_amount
FROM contracts_table
JOIN (SELECT *, profile ->> 'ReferenceYear' AS year_text, profile ->> 'ReferenceMonth' AS month_text FROM objects)
    USING (report_id, family, contract_pos)
