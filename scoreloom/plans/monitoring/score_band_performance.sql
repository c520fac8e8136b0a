-- uses: champion_scores
SELECT quarter_start, band, count(*) AS reports, count(label) AS labelled, count(*) FILTER (label = 1) AS bads,
       avg(label) AS bad_rate, avg(probability) FILTER (label IS NOT NULL) AS mean_probability
FROM champion_scores
GROUP BY ALL
