SELECT report_id,
       CASE WHEN disbursed_time LIKE '____-__-__ __:__:__' THEN $time(disbursed_time) END AS disbursed_at,
       strftime(disbursed_at, '%Y%m%d') AS day_key,
       disbursed_at IS NULL AS rejected
FROM report_headers
