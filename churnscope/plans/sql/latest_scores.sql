WITH ranked_scores AS (
    SELECT customerID, model_version, churn_probability AS raw, scored_at,
           (churn_probability IS NOT NULL AND NOT isnan(churn_probability)) AS usable,
           CASE WHEN churn_probability IS NOT NULL AND NOT isnan(churn_probability) THEN churn_probability END AS value,
           count(*) OVER (PARTITION BY customerID, model_version) AS n_scores,
           row_number() OVER (PARTITION BY customerID, model_version ORDER BY scored_at DESC, usable DESC, value DESC NULLS LAST, (raw IS NULL) ASC) AS rn
    FROM churn_scores 
),
latest AS (
    SELECT * FROM ranked_scores WHERE rn = 1
)
SELECT customerID, model_version, raw AS churn_probability, CAST(scored_at AS TIMESTAMP) AS scored_at, n_scores
FROM latest
