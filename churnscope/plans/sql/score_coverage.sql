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
n AS (SELECT count(*) AS customers FROM customers)
SELECT l.model_version, n.customers,
       CAST(count(c.customerID) AS BIGINT) AS scored,
       CAST(count(CASE WHEN c.customerID IS NOT NULL AND l.usable THEN 1 END) AS BIGINT) AS usable,
       n.customers - count(c.customerID) AS unscored,
       CAST(count(CASE WHEN c.customerID IS NULL THEN 1 END) AS BIGINT) AS orphan_keys
FROM latest l LEFT JOIN customers c ON l.customerID = c.customerID, n
GROUP BY l.model_version, n.customers
