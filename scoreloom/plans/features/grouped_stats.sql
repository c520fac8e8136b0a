-- uses: typed_profiles
SELECT customer_id, family, CAST(year(month) AS INTEGER) AS ref_year,
       avg(residual_amount) AS residual_amount_mean,
       min(residual_amount) AS residual_amount_min,
       max(residual_amount) AS residual_amount_max,
       coalesce(sum(residual_amount), 0) AS residual_amount_sum,
       count(residual_amount) AS residual_amount_count,
       coalesce(sum(residual_amount), 0) / 12 AS residual_amount_avg
FROM typed_profiles
GROUP BY ALL
