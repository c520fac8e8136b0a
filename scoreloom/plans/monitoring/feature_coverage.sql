-- uses: weighed_features
SELECT feature, CAST(date_trunc('month', as_of) AS DATE) AS month, count(*) AS reports,
       count(*) - count(value) AS missing,
       count(*) FILTER (value = 0) AS zeros,
       count(*) FILTER (isinf(value)) AS infinite,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM weighed_features
WHERE origin = 'archive' AND model_name = 'champion'
GROUP BY ALL
