-- One row per report of either origin and sound model, with the label of its loan.
-- uses: weighed_features
SELECT * EXCLUDE (log_odds),
       1 / (1 + exp(-log_odds)) AS probability,
       CAST(round_even(487.122876205 - 28.853900818 * log_odds, 0) AS BIGINT) AS score,
       CAST(20 * floor(score / 20) AS BIGINT) AS band,
       CAST(date_trunc('quarter', as_of) AS DATE) AS quarter_start
FROM (
    SELECT origin, report_id, customer_id, as_of, model_name, intercept + sum(beta * weight) AS log_odds
    FROM weighed_features
    GROUP BY origin, report_id, customer_id, as_of, model_name, intercept
)
LEFT JOIN (
    SELECT report_id, max(defaulted) AS label FROM loan_outcomes WHERE defaulted IN (0, 1) GROUP BY report_id
) USING (report_id)
