(VALUES
  ('1','American Motors'),('2','Jeep'),('3','AM General'),('6','Chrysler'),('7','Dodge'),('8','Imperial'),('9','Plymouth'),
  ('10','Eagle'),('12','Ford'),('13','Lincoln'),('14','Mercury'),('18','Buick'),('19','Cadillac'),('20','Chevrolet'),
  ('21','Oldsmobile'),('22','Pontiac'),('23','GMC'),('24','Saturn'),('25','Grumman'),('26','Coda'),('29','Other Domestic'),
  ('30','Volkswagen'),('31','Alfa Romeo'),('32','Audi'),('33','Austin/Austin-Healey'),('34','BMW'),('36','Fiat'),
  ('37','Honda'),('38','Isuzu'),('39','Jaguar'),('40','Lancia'),('41','Mazda'),('42','Mercedes-Benz'),('43','MG'),
  ('44','Peugeot'),('45','Porsche'),('46','Renault'),('47','Saab'),('48','Subaru'),('49','Toyota'),('50','Triumph'),
  ('51','Volvo'),('52','Mitsubishi'),('53','Suzuki'),('54','Acura'),('55','Hyundai'),('56','Merkur'),('58','Infinite'),
  ('66','Mahindra'),('71','Ducati'),('72','Harley-Davidson'),('73','Kawasaki'),('74','Moto Guzzi'),('75','Norton'),
  ('76','Yamaha'),('77','Victory'),('78','Other Make Moped'),('79','Other Make Motored Cycle'),('80','Brockway'),
  ('81','Diamond Reo/Reo'),('82','Freightliner'),('83','FWD'),('84','International Harvester'),('85','Kenworth'),
  ('86','Mack'),('87','Peterbilt'),('89','White/Autocar, White/GMC'),('90','Bluebird'),('91','Eagle Coach'),
  ('92','Gillig'),('93','MCI'),('94','Thomas Built'),('95','Other Truck/Bus'),('97','Not Reported'),
  ('98','Other Make'),('99','Unknown Make')
)
