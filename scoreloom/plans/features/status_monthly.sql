-- uses: joined_profiles
SELECT report_id, month, lag,
       max(status) FILTER (family = 'Cards') AS cc_ln_grp,
       max(status) FILTER (family = 'Instalments') AS in_ln_grp,
       max(status) FILTER (family = 'NonInstalments') AS nonin_ln_group
FROM joined_profiles
WHERE family IN ('Cards', 'Instalments', 'NonInstalments') AND month IS NOT NULL
GROUP BY report_id, month, lag
