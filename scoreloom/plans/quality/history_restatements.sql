-- uses: typed_contracts, typed_profiles
WITH statements AS (
    SELECT family, contract_code, month, process_date, report_id, max(status) AS status
    FROM typed_profiles
    JOIN typed_contracts USING (report_id, family, contract_pos)
    JOIN report_headers USING (report_id)
    WHERE contract_code IS NOT NULL AND month IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
), sequences AS (
    SELECT family, contract_code, month, list(status ORDER BY process_date, report_id) AS statuses
    FROM statements
    GROUP BY ALL
    HAVING count(DISTINCT status) > 1
)
SELECT family, contract_code, month, len(statuses) AS reports, statuses[1] AS first_status, statuses[-1] AS last_status,
       len([step FOR step IN range(1, len(statuses)) IF statuses[step] <> statuses[step + 1]]) AS changes
FROM sequences
