-- uses: model_scores, champion_scores, contracts_table
WITH matched AS (
    SELECT request.report_id, request.customer_id, request.score,
           report.report_id AS last_report_id, report.score AS last_score
    FROM model_scores AS request
    LEFT JOIN champion_scores AS report ON report.customer_id = request.customer_id AND report.as_of <= request.as_of
    WHERE request.origin = 'request' AND request.model_name = 'champion'
    QUALIFY row_number() OVER (PARTITION BY request.report_id ORDER BY report.as_of DESC, report.report_id DESC) = 1
)
SELECT *, CASE WHEN last_report_id IS NOT NULL THEN (
    SELECT count(contract_code) FROM (
        SELECT contract_code FROM contracts_table WHERE report_id = matched.report_id
        EXCEPT
        SELECT contract_code FROM report_contracts WHERE report_id = matched.last_report_id
    )
) END AS new_contracts
FROM matched
