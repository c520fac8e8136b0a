-- uses: champion_scores, model_scores
WITH incoming AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, band, score
    FROM model_scores JOIN score_requests USING (report_id)
    WHERE origin = 'request' AND model_name = 'champion'
), counts AS (
    SELECT month, band, 0.5 + count(score) AS seen, 0.5 + count(*) - count(score) AS usual
    FROM (
        SELECT * FROM incoming
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT month) FROM incoming)), band, NULL FROM champion_scores
    )
    GROUP BY month, band
), shares AS (
    SELECT month,
           seen / sum(seen) OVER (PARTITION BY month) AS seen,
           usual / sum(usual) OVER (PARTITION BY month) AS usual
    FROM counts
    WHERE EXISTS (FROM champion_scores)
)
SELECT month, count(*) AS requests, avg(score) AS mean_score,
       (SELECT sum((seen - usual) * ln(seen / usual)) FROM shares WHERE month = incoming.month) AS psi
FROM incoming
GROUP BY month
