resolved AS (
    SELECT *, if(json_valid(url_config), url_config, NULL) AS doc,
           '$."' || replace(nullif(url_key, ''), '.', '"."') || '"' AS pointer,
           if(json_type(doc, pointer) = 'VARCHAR', json_extract_string(doc, pointer), NULL) AS url,
           regexp_extract(regexp_replace(url, '^\w+://[^/?#]*|[?#].*', '', 'g'), '([^/]*)/*$', 1) AS name,
           destination || '/' || if(name = '', 'dataset.zip', name) AS target
    FROM dataset_sources
)
