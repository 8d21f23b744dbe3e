WITH versions AS (
    SELECT DISTINCT * FROM subscribers
),
per_key AS (
    SELECT customerID, count(*) AS n_versions FROM versions GROUP BY customerID HAVING count(*) >= 2
)
SELECT v.customerID, v.gender, v.SeniorCitizen, v.Partner, v.Dependents, v.tenure, v.PhoneService, v.MultipleLines, v.InternetService, v.OnlineSecurity, v.OnlineBackup, v.DeviceProtection, v.TechSupport, v.StreamingTV, v.StreamingMovies, v.Contract, v.PaperlessBilling, v.PaymentMethod, v.MonthlyCharges, v.TotalCharges, v.Churn, p.n_versions
FROM versions v JOIN per_key p ON v.customerID = p.customerID
