WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
)
SELECT customerID, CAST((Partner IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS Partner, CAST((Dependents IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS Dependents,
       CAST((PhoneService IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS PhoneService, CAST((PaperlessBilling IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS PaperlessBilling, CAST((Churn IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS Churn
FROM customers
