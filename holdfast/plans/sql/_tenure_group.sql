CASE WHEN tenure < 12 THEN '0-12' WHEN tenure < 24 THEN '13-24' WHEN tenure < 48 THEN '25-48'
     WHEN tenure < 60 THEN '49-60' WHEN tenure >= 60 THEN '61+' END
