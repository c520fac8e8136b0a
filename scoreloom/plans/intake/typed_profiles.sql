SELECT report_id, $text(customer_id) AS customer_id, family, contract_pos,
       $month(ref_year || '-' || ref_month) AS month,
       $number(status) AS status,
       $text(default_flag) AS default_flag,
       $number(residual_amount) AS residual_amount,
       $number(utilization) AS utilization,
       $number(granted) AS granted,
       $number(guaranteed_amount) AS guaranteed_amount,
       CAST(len([sent FOR sent IN [raw.status, raw.residual_amount, raw.utilization, raw.granted, raw.guaranteed_amount]
                 IF $text(sent) IS NOT NULL AND $number(sent) IS NULL]) AS INTEGER) AS unreadable
FROM report_profiles AS raw
