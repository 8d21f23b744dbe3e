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
           count(*) OVER (PARTITION BY customerID, model_version) AS n_scores,
           row_number() OVER (PARTITION BY customerID, model_version ORDER BY scored_at DESC, usable DESC, value DESC NULLS LAST, (raw IS NULL) ASC) AS rn
    FROM churn_scores 
),
latest AS (
    SELECT * FROM ranked_scores WHERE rn = 1
),
old AS (SELECT customerID, value AS p FROM latest WHERE model_version = 'rf_2026_03'),
new AS (SELECT customerID, value AS p FROM latest WHERE model_version = 'rf_2026_06'),
pairs AS (
    SELECT c.MonthlyCharges,
           CASE WHEN o.p > 0.0::DOUBLE AND o.p <= 0.3::DOUBLE THEN 'Low Risk'
     WHEN o.p > 0.3::DOUBLE AND o.p <= 0.6::DOUBLE THEN 'Medium Risk'
     WHEN o.p > 0.6::DOUBLE AND o.p <= 1.0::DOUBLE THEN 'High Risk' END AS old_tier,
           CASE WHEN n.p > 0.0::DOUBLE AND n.p <= 0.3::DOUBLE THEN 'Low Risk'
     WHEN n.p > 0.3::DOUBLE AND n.p <= 0.6::DOUBLE THEN 'Medium Risk'
     WHEN n.p > 0.6::DOUBLE AND n.p <= 1.0::DOUBLE THEN 'High Risk' END AS new_tier
    FROM old o JOIN new n ON o.customerID = n.customerID JOIN customers c ON c.customerID = o.customerID
)
SELECT old_tier, new_tier, count(*) AS customer_count,
       CAST(coalesce(sum(CAST(MonthlyCharges AS DECIMAL(18, 2))), 0) AS DOUBLE) AS monthly_charges
FROM pairs GROUP BY old_tier, new_tier
