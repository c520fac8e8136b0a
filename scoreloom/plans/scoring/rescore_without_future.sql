-- uses: champion_scores, rescored_reports, joined_profiles
SELECT report_id,
       (
           SELECT count(*) FROM joined_profiles
           WHERE report_id = usual.report_id AND month - CAST(as_of AS DATE) BETWEEN 1 AND 30
       ) AS leaked_profiles,
       usual.score, past.probability AS strict_probability, past.score AS strict_score
FROM champion_scores AS usual JOIN rescored_reports AS past USING (report_id)
WHERE rule = 'strict'
