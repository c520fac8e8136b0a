-- uses: typed_contracts
SELECT *, customer_id || '_' || contract_code AS contract_key FROM typed_contracts
