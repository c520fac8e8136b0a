-- uses: joined_profiles
SELECT report_id, month, lag,
       coalesce(sum(residual_amount), 0) AS cc_os,
       coalesce(sum(credit_limit), 0) AS cc_lmt,
       coalesce(sum(utilization), 0) AS cc_utl,
       cc_os / nullif(cc_lmt, 0) AS cc_os_rate
FROM joined_profiles
WHERE family = 'Cards' AND month IS NOT NULL
GROUP BY report_id, month, lag
