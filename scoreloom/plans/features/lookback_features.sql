-- uses: card_monthly
WITH windows AS (
    SELECT report_id, measure, width,
           avg(value) AS value_mean, min(value) AS value_min, max(value) AS value_max,
           coalesce(sum(value), 0) AS value_sum, count(value) AS value_count, value_sum / width AS value_avg
    FROM (SELECT *, unnest([4, 7, 10]) AS width FROM card_monthly)
        UNPIVOT INCLUDE NULLS (value FOR measure IN (cc_utl, cc_os_rate))
    WHERE lag BETWEEN 0 AND width
    GROUP BY report_id, measure, width
)
SELECT report_id,
       max(value_mean) FILTER (measure = 'cc_utl' AND width = 4) AS cc_utl_mean_l4m,
       max(value_min) FILTER (measure = 'cc_utl' AND width = 4) AS cc_utl_min_l4m,
       max(value_max) FILTER (measure = 'cc_utl' AND width = 4) AS cc_utl_max_l4m,
       max(value_sum) FILTER (measure = 'cc_utl' AND width = 4) AS cc_utl_sum_l4m,
       max(value_count) FILTER (measure = 'cc_utl' AND width = 4) AS cc_utl_count_l4m,
       max(value_avg) FILTER (measure = 'cc_utl' AND width = 4) AS cc_utl_avg_l4m,
       max(value_mean) FILTER (measure = 'cc_utl' AND width = 7) AS cc_utl_mean_l7m,
       max(value_min) FILTER (measure = 'cc_utl' AND width = 7) AS cc_utl_min_l7m,
       max(value_max) FILTER (measure = 'cc_utl' AND width = 7) AS cc_utl_max_l7m,
       max(value_sum) FILTER (measure = 'cc_utl' AND width = 7) AS cc_utl_sum_l7m,
       max(value_count) FILTER (measure = 'cc_utl' AND width = 7) AS cc_utl_count_l7m,
       max(value_avg) FILTER (measure = 'cc_utl' AND width = 7) AS cc_utl_avg_l7m,
       max(value_mean) FILTER (measure = 'cc_utl' AND width = 10) AS cc_utl_mean_l10m,
       max(value_min) FILTER (measure = 'cc_utl' AND width = 10) AS cc_utl_min_l10m,
       max(value_max) FILTER (measure = 'cc_utl' AND width = 10) AS cc_utl_max_l10m,
       max(value_sum) FILTER (measure = 'cc_utl' AND width = 10) AS cc_utl_sum_l10m,
       max(value_count) FILTER (measure = 'cc_utl' AND width = 10) AS cc_utl_count_l10m,
       max(value_avg) FILTER (measure = 'cc_utl' AND width = 10) AS cc_utl_avg_l10m,
       max(value_mean) FILTER (measure = 'cc_os_rate' AND width = 4) AS cc_os_rate_mean_l4m,
       max(value_min) FILTER (measure = 'cc_os_rate' AND width = 4) AS cc_os_rate_min_l4m,
       max(value_max) FILTER (measure = 'cc_os_rate' AND width = 4) AS cc_os_rate_max_l4m,
       max(value_sum) FILTER (measure = 'cc_os_rate' AND width = 4) AS cc_os_rate_sum_l4m,
       max(value_count) FILTER (measure = 'cc_os_rate' AND width = 4) AS cc_os_rate_count_l4m,
       max(value_avg) FILTER (measure = 'cc_os_rate' AND width = 4) AS cc_os_rate_avg_l4m,
       max(value_mean) FILTER (measure = 'cc_os_rate' AND width = 7) AS cc_os_rate_mean_l7m,
       max(value_min) FILTER (measure = 'cc_os_rate' AND width = 7) AS cc_os_rate_min_l7m,
       max(value_max) FILTER (measure = 'cc_os_rate' AND width = 7) AS cc_os_rate_max_l7m,
       max(value_sum) FILTER (measure = 'cc_os_rate' AND width = 7) AS cc_os_rate_sum_l7m,
       max(value_count) FILTER (measure = 'cc_os_rate' AND width = 7) AS cc_os_rate_count_l7m,
       max(value_avg) FILTER (measure = 'cc_os_rate' AND width = 7) AS cc_os_rate_avg_l7m,
       max(value_mean) FILTER (measure = 'cc_os_rate' AND width = 10) AS cc_os_rate_mean_l10m,
       max(value_min) FILTER (measure = 'cc_os_rate' AND width = 10) AS cc_os_rate_min_l10m,
       max(value_max) FILTER (measure = 'cc_os_rate' AND width = 10) AS cc_os_rate_max_l10m,
       max(value_sum) FILTER (measure = 'cc_os_rate' AND width = 10) AS cc_os_rate_sum_l10m,
       max(value_count) FILTER (measure = 'cc_os_rate' AND width = 10) AS cc_os_rate_count_l10m,
       max(value_avg) FILTER (measure = 'cc_os_rate' AND width = 10) AS cc_os_rate_avg_l10m
FROM windows
GROUP BY report_id
