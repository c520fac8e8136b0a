-- The champion's full results for the reports of either origin.
-- uses: model_scores, weighed_features
SELECT origin, report_id, customer_id, as_of, probability, score,
       shown['cc_os_rate_avg_l25m'] AS cc_os_rate_avg_l25m,
       shown['card_summary_renounces'] AS card_summary_renounces,
       shown['contracts_summary_terminates'] AS contracts_summary_terminates,
       shown['in_ln_grp_max_l4m'] AS in_ln_grp_max_l4m,
       shown['cashL_mth_pmt_sum_l4m'] AS cashL_mth_pmt_sum_l4m,
       shown['cc_os_rate_max_l25m'] AS cc_os_rate_max_l25m,
       shown['od_utl_rate_max_l25m'] AS od_utl_rate_max_l25m,
       shown['pct_rm_term_lv'] AS pct_rm_term_lv,
       shown['consumerL_mth_pmt_sum_l25m'] AS consumerL_mth_pmt_sum_l25m,
       points['cc_os_rate_avg_l25m'] AS points_cc_os_rate_avg_l25m,
       points['card_summary_renounces'] AS points_card_summary_renounces,
       points['contracts_summary_terminates'] AS points_contracts_summary_terminates,
       points['in_ln_grp_max_l4m'] AS points_in_ln_grp_max_l4m,
       points['cashL_mth_pmt_sum_l4m'] AS points_cashL_mth_pmt_sum_l4m,
       points['cc_os_rate_max_l25m'] AS points_cc_os_rate_max_l25m,
       points['od_utl_rate_max_l25m'] AS points_od_utl_rate_max_l25m,
       points['pct_rm_term_lv'] AS points_pct_rm_term_lv,
       points['consumerL_mth_pmt_sum_l25m'] AS points_consumerL_mth_pmt_sum_l25m
FROM model_scores
JOIN (
    SELECT origin, report_id, model_name,
           map_from_entries(list((feature, coalesce(value, -1)))) AS shown,
           map_from_entries(list((feature, hundredths / 100))) AS points
    FROM weighed_features
    WHERE model_name = 'champion'
    GROUP BY ALL
) USING (origin, report_id, model_name)
