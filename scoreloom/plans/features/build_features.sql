-- uses: usable_reports, summary_features, card_usage_features, living_totals
-- uses: overdraft_features, payment_features, status_features
SELECT report_id, customer_id, as_of,
       cc_os_rate_avg_l25m, card_summary_renounces, contracts_summary_terminates, in_ln_grp_max_l4m,
       cashL_mth_pmt_sum_l4m, cc_os_rate_max_l25m, od_utl_rate_max_l25m, pct_rm_term_lv, consumerL_mth_pmt_sum_l25m
FROM usable_reports
JOIN summary_features USING (report_id)
JOIN card_usage_features USING (report_id)
JOIN living_totals USING (report_id)
JOIN overdraft_features USING (report_id)
JOIN payment_features USING (report_id)
JOIN status_features USING (report_id)
