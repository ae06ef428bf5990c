CASE WHEN tenure = 0 THEN 0 ELSE totalcharges / tenure END AS avg_monthly_charge,
${tenure_group} AS tenure_group,
(internetservice != 'No')::INT AS has_internet,
(phoneservice = 'Yes')::INT AS has_phone,
len(list_filter([onlinesecurity, onlinebackup, deviceprotection, techsupport],
                lambda addon: addon = 'Yes'))::INT AS num_addons,
(contract = 'Month-to-month')::INT AS is_month_to_month,
(paymentmethod = 'Electronic check')::INT AS is_electronic_check
