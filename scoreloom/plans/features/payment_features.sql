-- uses: usable_reports, instalment_monthly
SELECT report_id,
       nullif(sum(coalesce(cashL_mth_pmt, 0)) FILTER (lag BETWEEN 0 AND 4), 'NaN') AS cashL_mth_pmt_sum_l4m,
       nullif(sum(coalesce(cashL_mth_pmt, 0)) FILTER (lag BETWEEN 0 AND 25), 'NaN') AS cashL_mth_pmt_sum_l25m,
       nullif(sum(coalesce(consumerL_mth_pmt, 0)) FILTER (lag BETWEEN 0 AND 4), 'NaN') AS consumerL_mth_pmt_sum_l4m,
       nullif(sum(coalesce(consumerL_mth_pmt, 0)) FILTER (lag BETWEEN 0 AND 25), 'NaN') AS consumerL_mth_pmt_sum_l25m
FROM usable_reports LEFT JOIN instalment_monthly USING (report_id)
GROUP BY report_id
