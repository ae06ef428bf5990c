WITH ${requests}
FROM request_records
