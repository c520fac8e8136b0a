SELECT report_id, $text(customer_id) AS customer_id, family, contract_pos,
       $text(contract_code) AS contract_code,
       $text(financing_type) AS financing_type,
       $text(phase) AS phase,
       $day(start_date) AS start_date,
       $day(last_update) AS last_update,
       $number(credit_limit) AS credit_limit,
       if(isfinite(total_amount), total_amount, NULL) AS total_amount,
       if(isfinite(total_instalments), total_instalments, NULL) AS total_instalments,
       if(isfinite(remaining_amount), remaining_amount, NULL) AS remaining_amount,
       if(isfinite(remaining_instalments), remaining_instalments, NULL) AS remaining_instalments
FROM report_contracts
