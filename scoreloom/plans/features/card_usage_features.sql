-- uses: usable_reports, card_monthly
SELECT report_id,
       max(cc_os_rate) AS cc_os_rate_max_l25m,
       CASE WHEN count(month) > 0 THEN coalesce(sum(cc_os_rate), 0) / 25 END AS cc_os_rate_avg_l25m
FROM usable_reports
LEFT JOIN (SELECT * FROM card_monthly WHERE lag BETWEEN 0 AND 25) USING (report_id)
GROUP BY report_id
