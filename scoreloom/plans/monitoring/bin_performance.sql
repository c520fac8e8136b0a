-- uses: champion_scores, weighed_features
WITH counts AS (
    SELECT feature, bin, count(*) FILTER (label = 0) AS goods, count(*) FILTER (label = 1) AS bads, weight AS model_woe
    FROM weighed_features JOIN champion_scores USING (origin, report_id, model_name)
    WHERE label IS NOT NULL
    GROUP BY ALL
), weights AS (
    SELECT *,
           nullif(goods, 0) / sum(goods) OVER (PARTITION BY feature) AS good_share,
           nullif(bads, 0) / sum(bads) OVER (PARTITION BY feature) AS bad_share,
           ln(good_share / bad_share) AS observed_woe,
           (good_share - bad_share) * observed_woe AS bin_iv
    FROM counts
)
SELECT * EXCLUDE (good_share, bad_share), coalesce(sum(bin_iv) OVER (PARTITION BY feature), 0) AS feature_iv
FROM weights
