-- uses: model_scores
SELECT report_id, model_name, probability, score FROM model_scores WHERE origin = 'archive'
