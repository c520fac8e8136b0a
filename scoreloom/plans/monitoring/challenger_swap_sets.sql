-- uses: champion_scores, model_scores
SELECT champion.band AS champion_band, challenger.band AS challenger_band, count(*) AS reports,
       count(champion.label) AS labelled, count(*) FILTER (champion.label = 1) AS bads, avg(champion.label) AS bad_rate
FROM champion_scores AS champion JOIN model_scores AS challenger USING (origin, report_id)
WHERE challenger.model_name = 'challenger'
GROUP BY ALL
