-- uses: usable_reports, typed_contracts, typed_profiles
SELECT report_id, issue, count(*) AS row_count
FROM (
    SELECT report_id, 'no_header' AS issue
    FROM (
        SELECT report_id FROM report_counters
        UNION ALL SELECT report_id FROM report_contracts
        UNION ALL SELECT report_id FROM report_profiles
    )
    ANTI JOIN report_headers USING (report_id)
    UNION ALL
    SELECT report_id, 'unusable_header' FROM report_headers ANTI JOIN usable_reports USING (report_id)
    UNION ALL
    SELECT report_id, 'refiled' FROM usable_reports QUALIFY count(*) OVER (PARTITION BY customer_id, as_of) > 1
    UNION ALL
    SELECT report_id, 'no_contract'
    FROM report_profiles ANTI JOIN report_contracts USING (report_id, family, contract_pos)
    UNION ALL
    SELECT report_id, 'repeated_code' FROM typed_contracts WHERE contract_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id, contract_code) > 1
    UNION ALL
    SELECT report_id, 'repeated_month' FROM typed_profiles WHERE month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id, family, contract_pos, month) > 1
)
GROUP BY report_id, issue
