-- uses: usable_reports, overdraft_monthly
SELECT report_id,
       if(max(od_utl_rate) = 'Infinity', 1, max(od_utl_rate)) AS od_utl_rate_max_l25m,
       max(od_lmt) AS od_lmt_max_l25m, sum(od_lmt) AS od_lmt_sum_l25m, sum(od_lmt) / 25 AS od_lmt_avg_l25m,
       max(od_utl) AS od_utl_max_l25m, sum(od_utl) AS od_utl_sum_l25m, sum(od_utl) / 25 AS od_utl_avg_l25m
FROM usable_reports
LEFT JOIN (SELECT * FROM overdraft_monthly WHERE lag BETWEEN 0 AND 25) USING (report_id)
GROUP BY report_id
