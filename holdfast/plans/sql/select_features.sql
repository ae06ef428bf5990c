SELECT customerid, gender, seniorcitizen, partner, dependents, tenure, contract, paperlessbilling,
       paymentmethod, monthlycharges, totalcharges,
       CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churned
FROM subscribers
