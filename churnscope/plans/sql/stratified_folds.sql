WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
),
feature_rows AS (
    SELECT customerID, CAST((Churn IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS label FROM customers
    WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:folds:' || customerID), customerID) AS rnk,
           count(*) OVER (PARTITION BY label) AS stratum
    FROM feature_rows
)
SELECT customerID, label, CAST((rnk - 1) % 5 AS INTEGER) AS fold FROM ranked
