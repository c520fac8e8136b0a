-- The champion's results under the 'fresh' and the 'strict' rule, which change only the windowed features.
-- uses: joined_profiles, weighed_features
WITH profiles AS (
    SELECT 'fresh' AS rule, * REPLACE (
        if(process_date - last_update <= 183, credit_limit, NULL) AS credit_limit,
        if(process_date - last_update <= 183, residual_amount, NULL) AS residual_amount
    )
    FROM joined_profiles
    UNION ALL
    SELECT 'strict', * FROM joined_profiles WHERE month <= CAST(as_of AS DATE)
), months AS (
    SELECT rule, report_id, family, lag, max(status) AS status,
           coalesce(sum(residual_amount), 0) / nullif(sum(credit_limit), 0) AS card_rate,
           nullif(sum(coalesce(utilization, 0)) FILTER (financing_type = '41' AND contract_code IS NOT NULL)
                  / sum(coalesce(granted, 0)) FILTER (financing_type = '41' AND contract_code IS NOT NULL),
                  'NaN') AS usage,
           sum(if(financing_type = '22', coalesce(payment, 0), 0)) FILTER (contract_code IS NOT NULL) AS cash,
           sum(if(financing_type = '23', coalesce(payment, 0), 0)) FILTER (contract_code IS NOT NULL) AS consumer
    FROM profiles
    WHERE lag BETWEEN 0 AND 25
    GROUP BY rule, report_id, family, month, lag
), windowed AS (
    SELECT rule, report_id, MAP {
        'cc_os_rate_avg_l25m': sum(coalesce(card_rate, 0)) FILTER (family = 'Cards') / 25,
        'cc_os_rate_max_l25m': max(card_rate) FILTER (family = 'Cards'),
        'od_utl_rate_max_l25m': if(
            bool_or(family = 'NonInstalments' AND usage = 'Infinity'), 1, max(usage) FILTER (family = 'NonInstalments')
        ),
        'in_ln_grp_max_l4m': max(status) FILTER (family = 'Instalments' AND lag <= 4),
        'cashL_mth_pmt_sum_l4m':
            nullif(sum(if(isnan(cash), 0, cash)) FILTER (family = 'Instalments' AND lag <= 4), 'NaN'),
        'consumerL_mth_pmt_sum_l25m':
            nullif(sum(if(isnan(consumer), 0, consumer)) FILTER (family = 'Instalments'), 'NaN')
    } AS changed
    FROM months
    GROUP BY rule, report_id
), feature_values AS (
    SELECT rule, report_id, model_name, intercept, feature,
           if(regexp_matches(feature, '_l\d+m$'), changed[feature], value) AS value
    FROM (SELECT *, unnest(['fresh', 'strict']) AS rule FROM weighed_features)
    LEFT JOIN windowed USING (rule, report_id)
    WHERE origin = 'archive' AND model_name = 'champion'
)
SELECT rule, report_id,
       max(value) FILTER (feature = 'cc_os_rate_max_l25m') AS cc_os_rate_max_l25m,
       max(value) FILTER (feature = 'cc_os_rate_avg_l25m') AS cc_os_rate_avg_l25m,
       intercept + sum(beta * CASE WHEN value IS NULL THEN missing_woe
                                   WHEN list_contains(special_values, value) THEN special_woe
                                   ELSE woe[1 + len([point FOR point IN splits IF point <= value])] END) AS log_odds,
       1 / (1 + exp(-log_odds)) AS probability,
       CAST(round_even(487.122876205 - 28.853900818 * log_odds, 0) AS BIGINT) AS score
FROM feature_values JOIN scorecard_bins USING (model_name, feature)
GROUP BY rule, report_id, intercept
