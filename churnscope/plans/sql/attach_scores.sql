WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
),
ranked_scores AS (
    SELECT customerID, model_version, churn_probability AS raw, scored_at,
           (churn_probability IS NOT NULL AND NOT isnan(churn_probability)) AS usable,
           CASE WHEN churn_probability IS NOT NULL AND NOT isnan(churn_probability) THEN churn_probability END AS value,
           count(*) OVER (PARTITION BY customerID) AS n_scores,
           row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, usable DESC, value DESC NULLS LAST, (raw IS NULL) ASC) AS rn
    FROM churn_scores WHERE model_version = 'rf_2026_06'
),
latest AS (
    SELECT * FROM ranked_scores WHERE rn = 1
)
SELECT c.customerID, l.value AS churn_probability, CAST(l.scored_at AS TIMESTAMP) AS scored_at
FROM customers c LEFT JOIN latest l ON c.customerID = l.customerID
