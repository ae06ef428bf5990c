SELECT customerid, tenure * monthlycharges AS tenure_x_monthly, tenure * totalcharges AS tenure_x_total,
       monthlycharges * totalcharges AS monthly_x_total,
       contract || '|' || internetservice AS contract_x_internet,
       contract || '|' || paymentmethod AS contract_x_payment,
       internetservice || '|' || paymentmethod AS internet_x_payment
FROM subscribers
