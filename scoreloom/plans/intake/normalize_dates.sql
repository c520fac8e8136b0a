-- uses: typed_contracts
SELECT report_id, family, contract_pos, start_date, last_update FROM typed_contracts
