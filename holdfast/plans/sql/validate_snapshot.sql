WITH subscriber_extracts AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, 0 AS delivery_id, NULL AS exported_at,
           COLUMNS(*)::VARCHAR
    FROM subscribers
),
${delivery_checks}
SELECT check_name, observed, passed,
       bool_and(passed OR check_name = 'consistency') OVER () AS snapshot_passed,
       (SELECT count(*) FROM subscribers) AS row_count
FROM checks
