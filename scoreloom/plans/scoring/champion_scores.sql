-- uses: model_scores
SELECT * FROM model_scores WHERE origin = 'archive' AND model_name = 'champion'
