-- uses: weighed_features
SELECT report_id,
       max(weight) FILTER (feature = 'cc_os_rate_avg_l25m') AS woe_cc_os_rate_avg_l25m,
       max(weight) FILTER (feature = 'card_summary_renounces') AS woe_card_summary_renounces,
       max(weight) FILTER (feature = 'contracts_summary_terminates') AS woe_contracts_summary_terminates,
       max(weight) FILTER (feature = 'in_ln_grp_max_l4m') AS woe_in_ln_grp_max_l4m,
       max(weight) FILTER (feature = 'cashL_mth_pmt_sum_l4m') AS woe_cashL_mth_pmt_sum_l4m,
       max(weight) FILTER (feature = 'cc_os_rate_max_l25m') AS woe_cc_os_rate_max_l25m,
       max(weight) FILTER (feature = 'od_utl_rate_max_l25m') AS woe_od_utl_rate_max_l25m,
       max(weight) FILTER (feature = 'pct_rm_term_lv') AS woe_pct_rm_term_lv,
       max(weight) FILTER (feature = 'consumerL_mth_pmt_sum_l25m') AS woe_consumerL_mth_pmt_sum_l25m,
       intercept + sum(beta * weight) AS log_odds,
       1 / (1 + exp(-log_odds)) AS probability
FROM weighed_features
WHERE origin = 'archive' AND model_name = 'champion'
GROUP BY report_id, intercept
