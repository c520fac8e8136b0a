-- The nine features of every accepted request, from its flat counters, contracts and profiles.
-- uses: parsed_requests, flatten_history, contracts_table, profiles_table
WITH recent AS (
    SELECT *, CAST(as_of AS DATE) - month <= 122 AS is_short,
           coalesce(nullif(total_amount / total_instalments, 'NaN'), 0) AS payment
    FROM profiles_table
    JOIN contracts_table USING (report_id, family, contract_pos)
    JOIN (SELECT report_id, as_of FROM parsed_requests) USING (report_id)
    WHERE CAST(as_of AS DATE) - month BETWEEN -30 AND 762
), cards AS (
    SELECT report_id, coalesce(sum(rate), 0) / 25 AS cc_os_rate_avg_l25m, max(rate) AS cc_os_rate_max_l25m
    FROM (
        SELECT report_id, coalesce(sum(residual_amount), 0) / nullif(sum(credit_limit), 0) AS rate
        FROM recent WHERE family = 'Cards' GROUP BY report_id, month
    )
    GROUP BY report_id
), overdrafts AS (
    SELECT report_id, if(max(rate) = 'Infinity', 1, max(rate)) AS od_utl_rate_max_l25m
    FROM (
        SELECT report_id, nullif(coalesce(sum(utilization), 0) / coalesce(sum(granted), 0), 'NaN') AS rate
        FROM recent
        WHERE family = 'NonInstalments' AND financing_type = '41' AND contract_code IS NOT NULL
        GROUP BY report_id, month
    )
    GROUP BY report_id
), loans AS (
    SELECT report_id,
           max(status) FILTER (is_short) AS in_ln_grp_max_l4m,
           nullif(sum(if(financing_type = '22', payment, 0)) FILTER (is_short AND contract_code IS NOT NULL), 'NaN')
               AS cashL_mth_pmt_sum_l4m,
           nullif(sum(if(financing_type = '23', payment, 0)) FILTER (contract_code IS NOT NULL), 'NaN')
               AS consumerL_mth_pmt_sum_l25m
    FROM recent WHERE family = 'Instalments' GROUP BY report_id
), living AS (
    SELECT report_id,
           nullif(coalesce(sum(remaining_instalments), 0) / coalesce(sum(total_instalments), 0), 'NaN')
               AS pct_rm_term_lv
    FROM contracts_table WHERE family = 'Instalments' AND phase = 'LV' GROUP BY report_id
), summaries AS (
    SELECT report_id,
           sum(value) FILTER (contains(path, 'Terminated')) AS contracts_summary_terminates,
           max(value) FILTER (path = 'Contract.Cards.Summary.NumberOfRenounced') AS card_summary_renounces
    FROM flatten_history GROUP BY report_id
)
SELECT report_id, customer_id, as_of,
       cc_os_rate_avg_l25m, card_summary_renounces, contracts_summary_terminates, in_ln_grp_max_l4m,
       cashL_mth_pmt_sum_l4m, cc_os_rate_max_l25m, od_utl_rate_max_l25m, pct_rm_term_lv, consumerL_mth_pmt_sum_l25m
FROM parsed_requests
LEFT JOIN cards USING (report_id)
LEFT JOIN overdrafts USING (report_id)
LEFT JOIN loans USING (report_id)
LEFT JOIN living USING (report_id)
LEFT JOIN summaries USING (report_id)
WHERE error IS NULL
