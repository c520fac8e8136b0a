-- uses: weighed_features
SELECT report_id,
       CAST(row_number() OVER (PARTITION BY report_id ORDER BY hundredths - best_hundredths, feature) AS INTEGER)
           AS reason_rank,
       feature,
       hundredths / 100 AS points,
       best_hundredths / 100 AS best_points,
       (best_hundredths - hundredths) / 100 AS shortfall
FROM weighed_features
WHERE origin = 'request' AND model_name = 'champion' AND hundredths < best_hundredths
QUALIFY reason_rank <= 3
