-- uses: joined_profiles
SELECT report_id, family, contract_pos, as_of, month, lag, status, residual_amount
FROM joined_profiles
WHERE CAST(as_of AS DATE) - month BETWEEN -30 AND 122
