-- uses: parsed_requests, champion_responses
SELECT report_id, request.customer_id, request.as_of, error, response.* EXCLUDE (origin, report_id, customer_id, as_of)
FROM parsed_requests AS request
LEFT JOIN (SELECT * FROM champion_responses WHERE origin = 'request') AS response USING (report_id)
