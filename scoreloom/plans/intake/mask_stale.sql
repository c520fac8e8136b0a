-- uses: typed_contracts, typed_profiles
SELECT report_id, family, contract_pos, month,
       CAST(ceil((process_date - last_update) / 30.5) AS BIGINT) AS update_lag,
       coalesce(process_date - last_update > 183, true) AS stale,
       if(stale, NULL, credit_limit) AS credit_limit,
       if(stale, NULL, residual_amount) AS residual_amount
FROM typed_profiles
LEFT JOIN typed_contracts USING (report_id, family, contract_pos)
LEFT JOIN report_headers USING (report_id)
