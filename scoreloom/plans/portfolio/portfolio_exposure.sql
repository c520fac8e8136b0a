-- uses: usable_reports, typed_contracts
SELECT ['type', 'family', 'all'][1 + grouping(family) + grouping(financing_type)] AS grain,
       family, financing_type,
       count(*) AS contracts,
       count(DISTINCT latest.customer_id) AS customers,
       coalesce(sum(credit_limit), 0) AS credit_limit,
       coalesce(sum(remaining_amount), 0) AS remaining_amount
FROM (
    SELECT * FROM usable_reports
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC, report_id DESC) = 1
) AS latest
JOIN typed_contracts USING (report_id)
WHERE phase = 'LV'
GROUP BY ROLLUP (family, financing_type)
