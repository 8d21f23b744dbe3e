WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
)
SELECT customerID, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(TotalCharges) AS DOUBLE))
     THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END AS TotalCharges
FROM customers
