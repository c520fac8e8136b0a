-- uses: usable_reports
SELECT report_id,
       sum(number) FILTER (contains(path, 'Terminated')) AS contracts_summary_terminates,
       max(number) FILTER (path = 'Contract.Cards.Summary.NumberOfRenounced') AS card_summary_renounces
FROM usable_reports
LEFT JOIN (SELECT report_id, path, $number(value) AS number FROM report_counters) USING (report_id)
GROUP BY report_id
