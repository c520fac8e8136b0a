-- The AUC is the Mann-Whitney statistic, from the mean ranks of the good reports.
-- uses: model_scores
WITH labelled AS (
    SELECT model_name, unnest([strftime(as_of, '%Y-Q') || quarter(as_of), 'all']) AS period, score, label
    FROM model_scores
    WHERE origin = 'archive' AND model_name IN ('champion', 'challenger') AND label IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           sum(label) OVER rising / nullif(sum(label) OVER everyone, 0)
               - sum(1 - label) OVER rising / nullif(sum(1 - label) OVER everyone, 0) AS gap
    FROM labelled
    WINDOW everyone AS (PARTITION BY model_name, period), rising AS (PARTITION BY model_name, period ORDER BY score)
)
SELECT model_name, period, count(*) FILTER (label = 0) AS goods, count(*) FILTER (label = 1) AS bads,
       (sum(mean_rank) FILTER (label = 0) - goods * (goods + 1) / 2) / nullif(goods * bads, 0) AS auc,
       2 * auc - 1 AS gini,
       max(abs(gap)) AS ks
FROM ranked
GROUP BY model_name, period
