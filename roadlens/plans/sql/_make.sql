CASE
  WHEN @1 = '35' AND @2 <= 1990 THEN 'Datsun' WHEN @1 = '35' AND @2 >= 1991 THEN 'Datsun/Nissan'
  WHEN @1 = '57' AND @2 <= 1990 THEN 'Lexus' WHEN @1 = '57' AND @2 >= 1991 THEN 'Yugo'
  WHEN @1 = '59' AND @2 <= 1990 THEN 'Other Imports' WHEN @1 = '59' AND @2 >= 1991 THEN 'Lexus'
  WHEN @1 = '60' AND @2 <= 1990 THEN 'BSA' WHEN @1 = '60' AND @2 >= 1991 THEN 'Daihatsu'
  WHEN @1 = '61' AND @2 <= 1990 THEN 'Ducati' WHEN @1 = '61' AND @2 >= 1991 THEN 'Sterling'
  WHEN @1 = '62' AND @2 <= 1990 THEN 'Harley-Davidson' WHEN @1 = '62' AND @2 >= 1991 THEN 'Land Rover'
  WHEN @1 = '63' AND @2 <= 1990 THEN 'Kawasaki' WHEN @1 = '63' AND @2 >= 1991 THEN 'Kia'
  WHEN @1 = '64' AND @2 <= 1990 THEN 'Moto Guzzi' WHEN @1 = '64' AND @2 >= 1991 THEN 'Daewoo'
  WHEN @1 = '65' AND @2 <= 1990 THEN 'Norton' WHEN @1 = '65' AND @2 >= 1991 THEN 'Smart'
  WHEN @1 = '67' AND @2 <= 1990 THEN 'Yamaha' WHEN @1 = '67' AND @2 >= 1991 THEN 'Scion'
  WHEN @1 = '69' AND @2 <= 1990 THEN 'Other Motor Cycle' WHEN @1 = '69' AND @2 >= 1991 THEN 'Other Imports'
  WHEN @1 = '70' AND @2 <= 1990 THEN 'Moped' WHEN @1 = '70' AND @2 >= 1991 THEN 'BSA'
  WHEN @1 = '88' AND @2 <= 1990 THEN 'White' WHEN @1 = '88' AND @2 >= 1991 THEN 'Iveco/Magirus'
  ELSE coalesce(mk.name, @1)
END
