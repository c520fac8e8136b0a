-- uses: usable_reports, joined_profiles, align_monthly
WITH dates AS (
    SELECT report_id, CAST(step AS INTEGER) AS months_back, CAST(as_of - to_months(step) AS DATE) AS as_of_date
    FROM usable_reports, range(13) AS steps(step)
), loan_months AS (
    SELECT DISTINCT report_id, month, true AS has_loans
    FROM joined_profiles
    WHERE family = 'Instalments' AND contract_code IS NOT NULL
), months AS (
    SELECT *, as_of_date - month BETWEEN -30 AND 122 AS is_short, as_of_date - month BETWEEN -30 AND 762 AS is_long
    FROM dates LEFT JOIN align_monthly USING (report_id) LEFT JOIN loan_months USING (report_id, month)
)
SELECT report_id, months_back, as_of_date,
       sum(if(cc_lmt = 0, 0, cc_os / cc_lmt)) FILTER (is_long) / 25 AS cc_os_rate_avg_l25m,
       max(in_ln_grp) FILTER (is_short) AS in_ln_grp_max_l4m,
       nullif(sum(coalesce(cashL_mth_pmt, 0)) FILTER (is_short AND has_loans), 'NaN') AS cashL_mth_pmt_sum_l4m,
       max(cc_os / nullif(cc_lmt, 0)) FILTER (is_long) AS cc_os_rate_max_l25m,
       if(bool_or(is_long AND od_lmt = 0 AND od_utl > 0), 1, max(nullif(od_utl / od_lmt, 'NaN')) FILTER (is_long))
           AS od_utl_rate_max_l25m,
       nullif(sum(coalesce(consumerL_mth_pmt, 0)) FILTER (is_long AND has_loans), 'NaN') AS consumerL_mth_pmt_sum_l25m
FROM months
GROUP BY report_id, months_back, as_of_date
