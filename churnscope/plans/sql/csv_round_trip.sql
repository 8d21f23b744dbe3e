SELECT customerID, tenure, MonthlyCharges,
       CASE WHEN TotalCharges = '' THEN NULL ELSE TotalCharges END AS TotalCharges,
       CASE WHEN Churn = '' THEN NULL ELSE Churn END AS Churn,
       CASE WHEN Contract = '' THEN NULL ELSE Contract END AS Contract
FROM subscribers
