SELECT 'customerID' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN customerID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT customerID) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(customerID, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'gender' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT gender) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(gender, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'SeniorCitizen' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN SeniorCitizen IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT SeniorCitizen) AS distinct_values,
       CAST(NULL AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'Partner' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN Partner IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT Partner) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(Partner, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'Dependents' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN Dependents IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT Dependents) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(Dependents, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'tenure' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN tenure IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT tenure) AS distinct_values,
       CAST(NULL AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'PhoneService' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN PhoneService IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT PhoneService) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(PhoneService, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'MultipleLines' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN MultipleLines IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT MultipleLines) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(MultipleLines, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'InternetService' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN InternetService IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT InternetService) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(InternetService, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'OnlineSecurity' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN OnlineSecurity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT OnlineSecurity) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(OnlineSecurity, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'OnlineBackup' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN OnlineBackup IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT OnlineBackup) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(OnlineBackup, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'DeviceProtection' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN DeviceProtection IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT DeviceProtection) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(DeviceProtection, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'TechSupport' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN TechSupport IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT TechSupport) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(TechSupport, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'StreamingTV' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN StreamingTV IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT StreamingTV) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(StreamingTV, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'StreamingMovies' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN StreamingMovies IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT StreamingMovies) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(StreamingMovies, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'Contract' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN Contract IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT Contract) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(Contract, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'PaperlessBilling' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN PaperlessBilling IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT PaperlessBilling) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(PaperlessBilling, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'PaymentMethod' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN PaymentMethod IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT PaymentMethod) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(PaymentMethod, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'MonthlyCharges' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN MonthlyCharges IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT MonthlyCharges) AS distinct_values,
       CAST(NULL AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'TotalCharges' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN TotalCharges IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT TotalCharges) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(TotalCharges, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(sum(CASE WHEN TotalCharges IS NOT NULL AND NOT coalesce(regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 1 ELSE 0 END) AS BIGINT) AS unparseable_count
FROM subscribers
UNION ALL
SELECT 'Churn' AS column_name, count(*) AS row_count,
       CAST(sum(CASE WHEN Churn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       count(DISTINCT Churn) AS distinct_values,
       CAST(sum(CASE WHEN regexp_matches(Churn, '^\s|\s$') THEN 1 ELSE 0 END) AS BIGINT) AS padded_count,
       CAST(NULL AS BIGINT) AS unparseable_count
FROM subscribers
