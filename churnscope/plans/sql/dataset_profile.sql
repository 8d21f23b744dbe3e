WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
),
stacked_levels AS (
    SELECT 'gender' AS source_column, 0 AS column_order, gender AS level FROM customers
    UNION ALL SELECT 'MultipleLines' AS source_column, 1 AS column_order, MultipleLines AS level FROM customers
    UNION ALL SELECT 'InternetService' AS source_column, 2 AS column_order, InternetService AS level FROM customers
    UNION ALL SELECT 'Contract' AS source_column, 3 AS column_order, Contract AS level FROM customers
    UNION ALL SELECT 'PaymentMethod' AS source_column, 4 AS column_order, PaymentMethod AS level FROM customers
    UNION ALL SELECT 'OnlineSecurity' AS source_column, 5 AS column_order, OnlineSecurity AS level FROM customers
    UNION ALL SELECT 'OnlineBackup' AS source_column, 6 AS column_order, OnlineBackup AS level FROM customers
    UNION ALL SELECT 'DeviceProtection' AS source_column, 7 AS column_order, DeviceProtection AS level FROM customers
    UNION ALL SELECT 'TechSupport' AS source_column, 8 AS column_order, TechSupport AS level FROM customers
    UNION ALL SELECT 'StreamingTV' AS source_column, 9 AS column_order, StreamingTV AS level FROM customers
    UNION ALL SELECT 'StreamingMovies' AS source_column, 10 AS column_order, StreamingMovies AS level FROM customers
),
distinct_levels AS (
    SELECT DISTINCT source_column, column_order, level FROM stacked_levels WHERE level IS NOT NULL
),
levels AS (
    SELECT source_column, column_order, level,
           CAST(row_number() OVER (PARTITION BY source_column ORDER BY level) - 1 AS INTEGER) AS position
    FROM distinct_levels
)
SELECT (SELECT count(*) FROM customers) AS n_rows,
       CAST(12 + (SELECT count(*) FROM levels WHERE position > 0) AS INTEGER) AS n_features,
       (SELECT CAST(sum(CAST((Churn IS NOT DISTINCT FROM 'Yes') AS INTEGER)) AS DOUBLE) / count(*) FROM customers) AS churn_share
