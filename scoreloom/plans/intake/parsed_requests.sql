-- Every request with its document, if that is one JSON object, and its envelope.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                   THEN CAST(payload AS JSON) END AS document
    FROM score_requests
), envelopes AS (
    SELECT *,
           $json_text(document -> '$.contract_info.customer_id') AS customer_id,
           $time(document ->> '$.contract_info.disbursed_time') AS as_of,
           document -> '$.pcb_info.pcb_output.CI_Req_Output.CreditHistory' AS history
    FROM documents
)
SELECT *,
       CASE WHEN document IS NOT NULL THEN coalesce(len(json_keys(history)) > 0, false) END AS has_history,
       CASE WHEN document IS NULL THEN 'bad_json'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN as_of IS NULL THEN 'bad_time' END AS error
FROM envelopes
