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
),
joined AS (
    SELECT c.*, l.value AS p FROM customers c LEFT JOIN latest l ON c.customerID = l.customerID
),
value_rows AS (
    SELECT customerID, tenure,
           round_even((MonthlyCharges) * 100.0, 0) / 100.0 AS MonthlyCharges,
           round_even((CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(TotalCharges) AS DOUBLE))
     THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END) * 100.0, 0) / 100.0 AS TotalCharges,
           Churn,
           round_even((p) * 100.0, 0) / 100.0 AS churn_probability,
           round_even(((MonthlyCharges * 0.6::DOUBLE) / CASE WHEN p < 0.02::DOUBLE THEN 0.02::DOUBLE ELSE p END) * 100.0, 0) / 100.0 AS predicted_cltv,
           round_even((CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(TotalCharges) AS DOUBLE))
     THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END) * 100.0, 0) / 100.0 AS historical_value_to_date,
           CASE WHEN p > 0.0::DOUBLE AND p <= 0.3::DOUBLE THEN 'Low Risk'
     WHEN p > 0.3::DOUBLE AND p <= 0.6::DOUBLE THEN 'Medium Risk'
     WHEN p > 0.6::DOUBLE AND p <= 1.0::DOUBLE THEN 'High Risk' END AS risk_tier,
           Contract, PaymentMethod, InternetService
    FROM joined
)
SELECT CAST(row_number() OVER (ORDER BY predicted_cltv DESC, customerID) AS INTEGER) AS rank,
       customerID, predicted_cltv, churn_probability, MonthlyCharges, tenure
FROM value_rows WHERE risk_tier = 'High Risk' AND predicted_cltv IS NOT NULL
ORDER BY rank LIMIT 20
