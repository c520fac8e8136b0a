-- uses: weighed_features, champion_scores
WITH rescored AS (
    SELECT feature, label, score,
           intercept + sum(weighed.beta * weight) OVER (PARTITION BY report_id) AS log_odds,
           round_even(487.122876205 - 28.853900818 * (log_odds + weighed.beta * (missing_woe - weight)), 0)
               AS score_without
    FROM weighed_features AS weighed
    JOIN champion_scores USING (origin, report_id, model_name)
    JOIN scorecard_bins USING (model_name, feature)
    WHERE label IS NOT NULL
), ranked AS (
    SELECT feature, label,
           (rank() OVER usual + count(*) OVER usual) / 2 AS usual_rank,
           (rank() OVER reduced + count(*) OVER reduced) / 2 AS reduced_rank
    FROM rescored
    WINDOW usual AS (PARTITION BY feature ORDER BY score), reduced AS (PARTITION BY feature ORDER BY score_without)
)
SELECT feature,
       0.5 + (avg(usual_rank) FILTER (label = 0) - avg(usual_rank) FILTER (label = 1)) / count(*) AS auc,
       0.5 + (avg(reduced_rank) FILTER (label = 0) - avg(reduced_rank) FILTER (label = 1)) / count(*) AS auc_without,
       auc - auc_without AS auc_lost
FROM ranked
GROUP BY feature
