-- uses: parsed_requests
SELECT report_id, customer_id, as_of, has_history, error FROM parsed_requests
