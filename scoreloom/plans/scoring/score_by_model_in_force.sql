-- uses: usable_reports, sound_models, score_all_models
SELECT report_id, as_of, model_name, probability, score
FROM (
    SELECT *, (
        SELECT model_name FROM sound_models WHERE valid_from <= as_of ORDER BY valid_from DESC, model_name DESC LIMIT 1
    ) AS model_name
    FROM usable_reports
)
LEFT JOIN score_all_models USING (report_id, model_name)
