WITH ${delivery_checks}
SELECT *, bool_and(passed OR check_name = 'consistency') OVER (PARTITION BY delivery_id) AS delivery_passed
FROM checks
