${stripped},
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(seniorcitizen, '[+-]?\d{1,9}') THEN seniorcitizen::INT END AS seniorcitizen,
        CASE WHEN regexp_full_match(tenure, '[+-]?\d{1,9}') THEN tenure::INT END AS tenure,
        CASE WHEN regexp_full_match(monthlycharges, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(monthlycharges AS DOUBLE))
             THEN monthlycharges::DOUBLE END AS monthlycharges,
        CASE WHEN regexp_full_match(totalcharges, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(totalcharges AS DOUBLE))
             THEN totalcharges::DOUBLE END AS totalcharges)
    FROM stripped
)
