-- uses: champion_scores
SELECT quarter_start, band, horizon_days,
       count(DISTINCT report_id) AS loans,
       count(DISTINCT report_id)
           FILTER (defaulted = 1 AND CAST(observed_at AS DATE) - CAST(as_of AS DATE) BETWEEN 0 AND horizon_days)
           AS defaults,
       defaults / loans AS default_rate
FROM (SELECT *, unnest([90, 180, 270, 360]) AS horizon_days FROM champion_scores)
JOIN loan_outcomes USING (report_id)
WHERE defaulted IN (0, 1)
GROUP BY quarter_start, band, horizon_days
