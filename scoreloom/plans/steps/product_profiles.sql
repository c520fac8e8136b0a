-- uses: typed_contracts, typed_profiles
SELECT report_id, family, contract_pos, month, product, granted, utilization,
       CASE WHEN family = 'Instalments' THEN nullif(total_amount / total_instalments, 'NaN') END AS payment
FROM typed_profiles
JOIN typed_contracts USING (report_id, family, contract_pos)
JOIN (
    VALUES ('NonInstalments', '41', 'overdraft'),
           ('Instalments', '22', 'cash_loan'),
           ('Instalments', '23', 'consumer_loan')
) AS products(family, financing_type, product) USING (family, financing_type)
WHERE contract_code IS NOT NULL
