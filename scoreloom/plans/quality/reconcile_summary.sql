-- uses: usable_reports
WITH checks AS (
    SELECT *, unnest(['NumberOfLiving', 'NumberOfTerminated']) AS counter
    FROM (SELECT report_id, unnest(['Instalments', 'NonInstalments', 'Cards']) AS family FROM usable_reports)
), compared AS (
    SELECT *,
           (
               SELECT $number(value) FROM report_counters
               WHERE report_id = checks.report_id AND path = 'Contract.' || family || '.Summary.' || counter
           ) AS stated,
           (
               SELECT count(*) FROM report_contracts
               WHERE report_id = checks.report_id AND family = checks.family
                 AND if(counter = 'NumberOfLiving', phase = 'LV', phase IN ('TM', 'TA'))
           ) AS listed
    FROM checks
)
SELECT * FROM compared WHERE stated <> listed OR (stated IS NULL AND listed > 0)
