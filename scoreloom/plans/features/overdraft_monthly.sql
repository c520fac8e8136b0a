-- uses: joined_profiles
SELECT report_id, month, lag,
       coalesce(sum(granted), 0) AS od_lmt,
       coalesce(sum(utilization), 0) AS od_utl,
       nullif(od_utl / od_lmt, 'NaN') AS od_utl_rate
FROM joined_profiles
WHERE family = 'NonInstalments' AND financing_type = '41' AND contract_code IS NOT NULL AND month IS NOT NULL
GROUP BY report_id, month, lag
