field_list(field_no, header, kind, allowed, high) AS (VALUES
    (1, 'customerID', 'string', NULL, NULL),
    (2, 'gender', 'string', ['Male', 'Female'], NULL),
    (3, 'SeniorCitizen', 'int', NULL, 1),
    (4, 'Partner', 'string', ['Yes', 'No'], NULL),
    (5, 'Dependents', 'string', ['Yes', 'No'], NULL),
    (6, 'tenure', 'int', NULL, 100),
    (7, 'PhoneService', 'string', ['Yes', 'No'], NULL),
    (8, 'MultipleLines', 'string', ['Yes', 'No', 'No phone service'], NULL),
    (9, 'InternetService', 'string', ['DSL', 'Fiber optic', 'No'], NULL),
    (10, 'OnlineSecurity', 'string', ['Yes', 'No', 'No internet service'], NULL),
    (11, 'OnlineBackup', 'string', ['Yes', 'No', 'No internet service'], NULL),
    (12, 'DeviceProtection', 'string', ['Yes', 'No', 'No internet service'], NULL),
    (13, 'TechSupport', 'string', ['Yes', 'No', 'No internet service'], NULL),
    (14, 'StreamingTV', 'string', ['Yes', 'No', 'No internet service'], NULL),
    (15, 'StreamingMovies', 'string', ['Yes', 'No', 'No internet service'], NULL),
    (16, 'Contract', 'string', ['Month-to-month', 'One year', 'Two year'], NULL),
    (17, 'PaperlessBilling', 'string', ['Yes', 'No'], NULL),
    (18, 'PaymentMethod', 'string', NULL, NULL),
    (19, 'MonthlyCharges', 'double', NULL, 500),
    (20, 'TotalCharges', 'double', NULL, 10000),
    (21, 'Churn', 'string', ['Yes', 'No'], NULL)
),
fields AS (SELECT *, lower(header) AS field FROM field_list)
