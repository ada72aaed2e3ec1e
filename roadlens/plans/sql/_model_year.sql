CASE WHEN @1 IN ('99', '9998', 'Unknown') THEN NULL WHEN length(@1) < 4 THEN '19' || @1 ELSE @1 END
