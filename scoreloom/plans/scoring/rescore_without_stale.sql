-- uses: champion_scores, rescored_reports, mask_stale
SELECT report_id,
       (SELECT count(*) FROM mask_stale WHERE report_id = usual.report_id AND family = 'Cards' AND stale)
           AS stale_profiles,
       cc_os_rate_max_l25m, cc_os_rate_avg_l25m, usual.score, fresh.score AS fresh_score
FROM champion_scores AS usual JOIN rescored_reports AS fresh USING (report_id)
WHERE rule = 'fresh'
