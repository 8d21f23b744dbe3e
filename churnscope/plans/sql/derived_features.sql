WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
single_version AS (
    SELECT customerID FROM versions GROUP BY customerID HAVING count(*) = 1
),
customers AS (
    SELECT * FROM versions WHERE customerID IN (SELECT customerID FROM single_version)
)
SELECT customerID,
       CAST(CAST((OnlineSecurity IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((OnlineBackup IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((DeviceProtection IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((TechSupport IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((StreamingTV IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((StreamingMovies IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS INTEGER) AS num_addon_services,
       CAST(coalesce(tenure <= 6, false) AS INTEGER) AS is_new_customer,
       (CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(TotalCharges) AS DOUBLE))
     THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END) / CASE WHEN tenure = 0 THEN 1 ELSE tenure END AS charges_per_tenure_month,
       CAST(NOT (InternetService IS NOT DISTINCT FROM 'No') AS INTEGER) AS has_internet
FROM customers
