-- uses: champion_scores
SELECT report_id, customer_id, score,
       count(*) OVER short_window AS reports_l4m,
       count(*) OVER long_window AS reports_l25m,
       min(score) OVER long_window AS score_min_l25m,
       avg(score) OVER long_window AS score_mean_l25m
FROM (SELECT *, CAST(as_of AS DATE) - DATE '1970-01-01' AS day FROM champion_scores)
WINDOW short_window AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 122 PRECEDING AND 1 PRECEDING),
       long_window AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 762 PRECEDING AND 1 PRECEDING)
