-- uses: champion_scores
SELECT report_id, probability,
       CAST(round_even(487.122876205 + 28.853900818 * ln((1 - probability) / probability), 0) AS BIGINT) AS score
FROM champion_scores
