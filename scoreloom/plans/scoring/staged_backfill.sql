-- uses: model_scores
SELECT report_id, CAST(date_trunc('month', as_of) AS DATE) AS as_of_month, model_name, probability, score
FROM model_scores
WHERE origin = 'archive' AND model_name = 'challenger'
