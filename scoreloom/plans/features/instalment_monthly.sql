-- uses: joined_profiles
SELECT report_id, month, lag,
       nullif(sum(coalesce(payment, 0)), 'NaN') AS ins_mthly_pmt,
       nullif(sum(coalesce(payment, 0)) FILTER (financing_type = '22'), 'NaN') AS cashL_mth_pmt,
       nullif(sum(coalesce(payment, 0)) FILTER (financing_type = '23'), 'NaN') AS consumerL_mth_pmt
FROM joined_profiles
WHERE family = 'Instalments' AND contract_code IS NOT NULL AND month IS NOT NULL
GROUP BY report_id, month, lag
