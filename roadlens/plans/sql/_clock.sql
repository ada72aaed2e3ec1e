CASE WHEN regexp_full_match(trim(@1), '[0-9]{1,2}') AND regexp_full_match(trim(@2), '[0-9]{1,2}')
          AND CAST(trim(@1) AS INTEGER) BETWEEN 0 AND 23 AND CAST(trim(@2) AS INTEGER) BETWEEN 0 AND 59
     THEN printf('%02d:%02d' || '@3' || '%s', (CAST(trim(@1) AS INTEGER) + 11) % 12 + 1, CAST(trim(@2) AS INTEGER),
                 CASE WHEN CAST(trim(@1) AS INTEGER) < 12 THEN 'AM' ELSE 'PM' END)
END
