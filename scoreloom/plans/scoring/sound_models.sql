SELECT model_name, valid_from, intercept
FROM scorecard_models JOIN scorecard_bins USING (model_name)
GROUP BY ALL
HAVING isfinite(intercept)
   AND list(feature ORDER BY feature) = list_sort([
           'cc_os_rate_avg_l25m', 'card_summary_renounces', 'contracts_summary_terminates', 'in_ln_grp_max_l4m',
           'cashL_mth_pmt_sum_l4m', 'cc_os_rate_max_l25m', 'od_utl_rate_max_l25m', 'pct_rm_term_lv',
           'consumerL_mth_pmt_sum_l25m'
       ])
   AND bool_and(len(woe) = len(splits) + 1 AND splits = list_sort(list_distinct(splits)))
   AND bool_and(list_bool_and([
           coalesce(isfinite(number), false)
           FOR number IN splits || woe || special_values || [beta, missing_woe, special_woe]
       ]))
