-- uses: joined_profiles
SELECT report_id, family, contract_pos, min(absent) AS first_month, max(absent) AS last_month, count(*) AS months,
       count(*) FILTER (CAST(as_of AS DATE) - absent BETWEEN -30 AND 762) AS months_in_window
FROM (
    SELECT *, CAST(unnest(range(month + INTERVAL 1 MONTH, next_month, INTERVAL 1 MONTH)) AS DATE) AS absent
    FROM (
        SELECT *, lead(month) OVER (PARTITION BY report_id, family, contract_pos ORDER BY month) AS next_month
        FROM joined_profiles
        WHERE month IS NOT NULL
    )
)
GROUP BY report_id, family, contract_pos, month
