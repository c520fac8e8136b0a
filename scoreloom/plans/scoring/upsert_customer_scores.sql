-- uses: model_scores
SELECT customer_id, report_id, as_of, origin, probability, score
FROM model_scores
WHERE model_name = 'champion'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC, report_id DESC, origin = 'request' DESC) = 1
