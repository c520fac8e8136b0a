-- uses: joined_profiles
SELECT customer_id, contract_code, month, process_date, report_id, status, residual_amount, utilization
FROM joined_profiles
WHERE contract_code IS NOT NULL AND month IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, contract_code, month
    ORDER BY process_date DESC, report_id DESC,
             status DESC NULLS LAST, residual_amount DESC NULLS LAST, utilization DESC NULLS LAST
) = 1
