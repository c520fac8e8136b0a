-- uses: parsed_requests, flatten_history, contracts_table, profiles_table
SELECT report_id, error,
       (SELECT count(*) FROM flatten_history WHERE report_id = request.report_id) AS counter_rows,
       (SELECT count(*) FROM contracts_table WHERE report_id = request.report_id) AS contract_rows,
       (SELECT count(*) FROM profiles_table WHERE report_id = request.report_id) AS profile_rows
FROM parsed_requests AS request
