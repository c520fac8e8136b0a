-- uses: contract_objects
SELECT report_id, family, CAST(contract_pos AS INTEGER) AS contract_pos, customer_id,
       $json_text(contract -> '$.CommonData.CBContractCode') AS contract_code,
       customer_id || '_' || contract_code AS contract_key,
       $json_text(contract -> '$.CommonData.TypeOfFinancing') AS financing_type,
       $json_text(contract -> '$.CommonData.ContractPhase') AS phase,
       $day(contract ->> '$.CommonData.DateOfLastUpdate') AS last_update,
       $number(contract ->> 'CreditLimit') AS credit_limit,
       $number(contract ->> 'TotalAmount') AS total_amount,
       $number(contract ->> 'TotalNumberOfInstalments') AS total_instalments,
       $number(contract ->> 'RemainingInstalmentsAmount') AS remaining_amount,
       $number(contract ->> 'RemainingInstalmentsNumber') AS remaining_instalments
FROM contract_objects
