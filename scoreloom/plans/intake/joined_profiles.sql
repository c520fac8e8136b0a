-- The profiles of usable reports, with their report's and their contract's columns.
-- uses: usable_reports, typed_contracts, typed_profiles
SELECT profile.* EXCLUDE (customer_id), report.* EXCLUDE (report_id),
       contract_code, financing_type, credit_limit, last_update,
       CASE WHEN family = 'Instalments' THEN nullif(total_amount / total_instalments, 'NaN') END AS payment,
       CAST(ceil((CAST(as_of AS DATE) - month) / 30.5) AS BIGINT) AS lag
FROM typed_profiles AS profile
JOIN usable_reports AS report USING (report_id)
LEFT JOIN typed_contracts USING (report_id, family, contract_pos)
