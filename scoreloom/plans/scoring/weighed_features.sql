-- One row per report of either origin, sound model and feature.
-- uses: build_features, request_features, sound_models
WITH reports AS (
    SELECT 'archive' AS origin, * FROM build_features
    UNION ALL
    SELECT 'request', * FROM request_features
), feature_values AS (
    SELECT * FROM reports
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (origin, report_id, customer_id, as_of))))
)
SELECT feature_values.*, model_name, intercept, beta,
       CAST(CASE WHEN value IS NULL THEN -1
                 WHEN list_contains(special_values, value) THEN -2
                 ELSE len([point FOR point IN splits IF point <= value]) END AS INTEGER) AS bin,
       CASE bin WHEN -1 THEN missing_woe WHEN -2 THEN special_woe ELSE woe[bin + 1] END AS weight,
       round_even(100 * (487.122876205 / 9 - 28.853900818 * (beta * weight + intercept / 9)), 0) AS hundredths,
       list_max([round_even(100 * (487.122876205 / 9 - 28.853900818 * (beta * entry + intercept / 9)), 0)
                 FOR entry IN woe]) AS best_hundredths
FROM feature_values JOIN scorecard_bins USING (feature) JOIN sound_models USING (model_name)
