-- uses: typed_contracts
SELECT report_id, family, contract_pos,
       nullif(total_amount / total_instalments, 'NaN') AS payment,
       remaining_amount / nullif(total_amount, 0) AS remaining_amount_share,
       nullif(remaining_instalments / total_instalments, 'NaN') AS remaining_term_share
FROM typed_contracts
WHERE family = 'Instalments' AND contract_code IS NOT NULL
