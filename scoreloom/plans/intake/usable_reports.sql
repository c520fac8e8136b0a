-- The archived reports that have a customer and an as-of time.
SELECT * FROM (
    SELECT report_id, $text(customer_id) AS customer_id, $time(disbursed_time) AS as_of, process_date
    FROM report_headers
)
WHERE customer_id IS NOT NULL AND as_of IS NOT NULL
