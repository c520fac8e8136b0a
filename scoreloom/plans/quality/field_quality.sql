WITH sent AS (
    SELECT field, family, raw
    FROM report_contracts UNPIVOT INCLUDE NULLS (raw FOR field IN (start_date, last_update, credit_limit))
    UNION ALL
    SELECT field, family, raw
    FROM report_profiles
        UNPIVOT INCLUDE NULLS (raw FOR field IN (status, residual_amount, utilization, granted, guaranteed_amount))
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY field, family, raw) AS copies,
           CASE WHEN $text(raw) IS NULL THEN 'blank'
                WHEN field IN ('start_date', 'last_update') THEN if($day(raw) IS NULL, 'unreadable', 'readable')
                ELSE if($number(raw) IS NULL, 'unreadable', 'readable') END AS verdict
    FROM sent
)
SELECT field, family, count(*) AS row_count,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict = 'readable') AS readable,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       first(raw ORDER BY copies DESC, raw) FILTER (verdict = 'unreadable') AS top_unreadable
FROM judged
GROUP BY field, family
