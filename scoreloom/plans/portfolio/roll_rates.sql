-- uses: typed_contracts, typed_profiles
WITH statuses AS (
    SELECT family, contract_code, month, max(status) AS status
    FROM typed_profiles JOIN typed_contracts USING (report_id, family, contract_pos)
    WHERE status IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.family, earlier.status AS from_status, later.status AS to_status, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.family, earlier.status) AS roll_rate
FROM statuses AS earlier
JOIN statuses AS later
    ON later.family = earlier.family
    AND later.contract_code = earlier.contract_code
    AND later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY earlier.family, earlier.status, later.status
