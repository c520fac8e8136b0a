-- uses: parsed_requests, flatten_history
SELECT report_id, customer_id,
       max(value) FILTER (path = 'Contract.Instalments.Summary.NumberOfTerminated') AS instalments_terminated,
       max(value) FILTER (path = 'Contract.NonInstalments.Summary.NumberOfTerminated') AS noninstalments_terminated,
       max(value) FILTER (path = 'Contract.Cards.Summary.NumberOfTerminated') AS cards_terminated,
       max(value) FILTER (path = 'Contract.Cards.Summary.NumberOfRenounced') AS cards_renounced,
       count(*) FILTER (
           kind IN ('string', 'number', 'boolean')
           AND path <> 'Contract.Cards.Summary.NumberOfRenounced'
           AND NOT regexp_full_match(path, 'Contract\.(Instalments|NonInstalments|Cards)\.Summary\.NumberOfTerminated')
       ) AS other_fields
FROM parsed_requests LEFT JOIN flatten_history USING (report_id)
WHERE error IS NULL
GROUP BY ALL
