models AS (FROM model_registry WHERE stage = 'Production')
