-- uses: joined_profiles
SELECT report_id, family, contract_pos, month, customer_id || '_' || contract_code AS contract_key,
       financing_type, credit_limit, payment, lag
FROM joined_profiles
