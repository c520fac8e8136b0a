-- uses: champion_scores
SELECT cutoff,
       count(*) FILTER (score >= cutoff) AS approved,
       approved / count(*) AS approval_rate,
       count(label) FILTER (score >= cutoff) AS approved_labelled,
       count(*) FILTER (score >= cutoff AND label = 1) AS approved_bads,
       avg(label) FILTER (score >= cutoff) AS bad_rate,
       avg(CAST(score < cutoff AS INTEGER)) FILTER (label = 1) AS bads_avoided
FROM (SELECT score, label, unnest((SELECT list(DISTINCT score) FROM champion_scores)) AS cutoff FROM champion_scores)
GROUP BY cutoff
