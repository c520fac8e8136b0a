-- uses: usable_reports, status_monthly
SELECT report_id,
       max(in_ln_grp) AS in_ln_grp_max_l4m,
       max(cc_ln_grp) AS cc_ln_grp_max_l4m,
       max(nonin_ln_group) AS nonin_ln_group_max_l4m
FROM usable_reports
LEFT JOIN (SELECT * FROM status_monthly WHERE lag BETWEEN 0 AND 4) USING (report_id)
GROUP BY report_id
