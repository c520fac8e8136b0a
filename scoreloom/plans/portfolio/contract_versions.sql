-- uses: usable_reports, typed_contracts
WITH sightings AS (
    SELECT report.customer_id, contract_code, phase, credit_limit, total_amount, as_of,
           row_number() OVER history AS position,
           position = 1
               OR phase IS DISTINCT FROM lag(phase) OVER history
               OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER history
               OR total_amount IS DISTINCT FROM lag(total_amount) OVER history AS is_new
    FROM typed_contracts JOIN usable_reports AS report USING (report_id)
    WHERE contract_code IS NOT NULL
    WINDOW history AS (PARTITION BY report.customer_id, contract_code ORDER BY as_of, report_id, family, contract_pos)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id, contract_code ORDER BY position) AS version_no
    FROM sightings
)
SELECT customer_id, contract_code, version_no, phase, credit_limit, total_amount,
       min(as_of) AS valid_from,
       lead(min(as_of)) OVER (PARTITION BY customer_id, contract_code ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY customer_id, contract_code, version_no, phase, credit_limit, total_amount
