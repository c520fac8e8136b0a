-- uses: weighed_features
SELECT report_id, feature, value, bin, weight AS woe
FROM weighed_features
WHERE origin = 'archive' AND model_name = 'challenger'
