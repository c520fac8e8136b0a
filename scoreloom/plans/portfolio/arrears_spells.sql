-- uses: typed_profiles
WITH statuses AS (
    SELECT report_id, family, contract_pos, month, max(status) AS status
    FROM typed_profiles
    WHERE month IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT report_id, family, contract_pos,
           min(month) AS first_month, max(month) AS last_month, count(*) AS months, max(status) AS worst_status
    FROM (
        SELECT *, month - to_months(row_number() OVER contract) AS run
        FROM statuses WHERE status >= 2
        WINDOW contract AS (PARTITION BY report_id, family, contract_pos ORDER BY month)
    )
    GROUP BY report_id, family, contract_pos, run
)
SELECT spells.*,
       CASE WHEN bool_or(month = last_month + INTERVAL 1 MONTH) THEN 'cured'
            WHEN bool_or(month > last_month) THEN 'gap'
            ELSE 'open' END AS ending
FROM spells JOIN statuses USING (report_id, family, contract_pos)
GROUP BY ALL
