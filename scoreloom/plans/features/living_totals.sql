-- uses: usable_reports, typed_contracts
SELECT report_id, remain_amt, remain_term, total_amt, total_term,
       nullif(remain_term / total_term, 'NaN') AS pct_rm_term_lv
FROM usable_reports
LEFT JOIN (
    SELECT report_id,
           coalesce(sum(remaining_amount), 0) AS remain_amt,
           coalesce(sum(remaining_instalments), 0) AS remain_term,
           coalesce(sum(total_amount), 0) AS total_amt,
           coalesce(sum(total_instalments), 0) AS total_term
    FROM typed_contracts
    WHERE family = 'Instalments' AND phase = 'LV'
    GROUP BY report_id
) USING (report_id)
