-- uses: summary_features, card_usage_features, living_totals, overdraft_features, payment_features, status_features
SELECT *
FROM summary_features
FULL JOIN living_totals USING (report_id)
FULL JOIN card_usage_features USING (report_id)
FULL JOIN overdraft_features USING (report_id)
FULL JOIN payment_features USING (report_id)
FULL JOIN status_features USING (report_id)
