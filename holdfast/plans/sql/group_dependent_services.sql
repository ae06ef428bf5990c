SELECT customerid,
       if(internetservice = 'No', 'No', internetservice
          || if(onlinesecurity = 'Yes', '+onlinesecurity', '')
          || if(onlinebackup = 'Yes', '+onlinebackup', '')
          || if(deviceprotection = 'Yes', '+deviceprotection', '')
          || if(techsupport = 'Yes', '+techsupport', '')
          || if(streamingtv = 'Yes', '+streamingtv', '')
          || if(streamingmovies = 'Yes', '+streamingmovies', '')) AS internet_bundle,
       regexp_replace(COLUMNS('^(online|device|tech|streaming)'), '^No internet service$', 'No')
FROM subscribers
