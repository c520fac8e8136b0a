-- uses: card_monthly, overdraft_monthly, instalment_monthly, status_monthly
SELECT * EXCLUDE (cc_os_rate, od_utl_rate)
FROM card_monthly
FULL JOIN overdraft_monthly USING (report_id, month, lag)
FULL JOIN instalment_monthly USING (report_id, month, lag)
FULL JOIN status_monthly USING (report_id, month, lag)
