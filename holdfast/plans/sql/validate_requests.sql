WITH ${requests}
SELECT *, CASE status_code WHEN 422 THEN 'UNPROCESSABLE_ENTITY' WHEN 400 THEN 'VALIDATION_ERROR' END AS error_code
FROM verdicts
