-- uses: weighed_features
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS reports,
       CASE WHEN count(DISTINCT a.weight) > 1 AND count(DISTINCT b.weight) > 1
            THEN corr(a.weight, b.weight) END AS correlation
FROM weighed_features AS a JOIN weighed_features AS b USING (origin, model_name, report_id)
WHERE origin = 'archive' AND model_name = 'champion' AND a.feature < b.feature
GROUP BY a.feature, b.feature
