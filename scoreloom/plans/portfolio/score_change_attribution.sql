-- uses: champion_scores, weighed_features
WITH steps AS (
    SELECT report_id, customer_id,
           lag(report_id) OVER history AS previous_report_id,
           CAST(CAST(as_of AS DATE) - CAST(lag(as_of) OVER history AS DATE) AS INTEGER) AS days_between,
           score - lag(score) OVER history AS score_change
    FROM champion_scores
    WINDOW history AS (PARTITION BY customer_id ORDER BY as_of, report_id)
), moves AS (
    SELECT report_id, feature,
           hundredths - lag(hundredths) OVER (PARTITION BY customer_id, feature ORDER BY as_of, report_id) AS change
    FROM weighed_features
    WHERE origin = 'archive' AND model_name = 'champion'
), largest AS (
    SELECT report_id, feature AS main_feature, change / 100 AS points_change
    FROM moves
    WHERE change <> 0
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY abs(change) DESC, feature) = 1
)
SELECT * FROM steps LEFT JOIN largest USING (report_id) WHERE previous_report_id IS NOT NULL
