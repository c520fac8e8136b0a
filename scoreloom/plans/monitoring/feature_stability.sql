-- uses: weighed_features
WITH cells AS (
    SELECT feature, CAST(date_trunc('quarter', as_of) AS DATE) AS quarter_start, bin,
           count(*) AS reports, sum(hundredths) / 100 AS points
    FROM weighed_features
    WHERE origin = 'archive' AND model_name = 'champion'
    GROUP BY ALL
), shares AS (
    SELECT *,
           (coalesce(reports, 0) + 0.5) / sum(coalesce(reports, 0) + 0.5) OVER bins AS seen,
           (all_reports + 0.5) / sum(all_reports + 0.5) OVER bins AS usual
    FROM (SELECT DISTINCT feature, quarter_start FROM cells)
    JOIN (SELECT feature, bin, sum(reports) AS all_reports, sum(points) AS all_points FROM cells GROUP BY ALL)
        USING (feature)
    LEFT JOIN cells USING (feature, quarter_start, bin)
    WINDOW bins AS (PARTITION BY feature, quarter_start)
)
SELECT feature, quarter_start,
       CAST(sum(reports) AS BIGINT) AS reports,
       sum((seen - usual) * ln(seen / usual)) AS psi,
       sum(points) / sum(reports) AS mean_points,
       sum(all_points) / sum(all_reports) AS baseline_points
FROM shares
GROUP BY feature, quarter_start
