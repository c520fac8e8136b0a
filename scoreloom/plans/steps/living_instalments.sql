-- uses: typed_contracts
SELECT report_id, family, contract_pos, total_amount, total_instalments, remaining_amount, remaining_instalments
FROM typed_contracts
WHERE family = 'Instalments' AND phase = 'LV'
