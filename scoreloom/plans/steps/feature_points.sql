-- uses: weighed_features
SELECT report_id,
       max(hundredths / 100) FILTER (feature = 'cc_os_rate_avg_l25m') AS points_cc_os_rate_avg_l25m,
       max(hundredths / 100) FILTER (feature = 'card_summary_renounces') AS points_card_summary_renounces,
       max(hundredths / 100) FILTER (feature = 'contracts_summary_terminates') AS points_contracts_summary_terminates,
       max(hundredths / 100) FILTER (feature = 'in_ln_grp_max_l4m') AS points_in_ln_grp_max_l4m,
       max(hundredths / 100) FILTER (feature = 'cashL_mth_pmt_sum_l4m') AS points_cashL_mth_pmt_sum_l4m,
       max(hundredths / 100) FILTER (feature = 'cc_os_rate_max_l25m') AS points_cc_os_rate_max_l25m,
       max(hundredths / 100) FILTER (feature = 'od_utl_rate_max_l25m') AS points_od_utl_rate_max_l25m,
       max(hundredths / 100) FILTER (feature = 'pct_rm_term_lv') AS points_pct_rm_term_lv,
       max(hundredths / 100) FILTER (feature = 'consumerL_mth_pmt_sum_l25m') AS points_consumerL_mth_pmt_sum_l25m
FROM weighed_features
WHERE origin = 'archive' AND model_name = 'champion'
GROUP BY report_id
