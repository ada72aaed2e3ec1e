"""Codebooks of the fatal-crash dataset.

Each codebook maps the codes stored in the crash, vehicle and person files to
labels, by the era in which a code meant something.  Labels are kept exactly as
the published crash marts carry them, misspellings included; ``REPAIRED_LABELS``
lists the corrected spellings used by the repair option.

Rule rows read ``(code, first_year, last_year, label)``; ``None`` leaves a side
of the year range open, and a two-item row holds for every year.
"""

from __future__ import annotations

from roadlens.functions.codebook import RAW, Codebook

# State codes and names (also used for the driver's licence state).
STATE_NAMES = {
    "1": "Alabama", "2": "Alaska", "4": "Arizona", "5": "Arkansas", "6": "California",
    "8": "Colorado", "9": "Connecticut", "10": "Delaware", "11": "District of Columbia",
    "12": "Florida", "13": "Georgia", "15": "Hawaii", "16": "Idaho", "17": "Illinois",
    "18": "Indiana", "19": "Iowa", "20": "Kansas", "21": "Kentucky", "22": "Louisiana",
    "23": "Maine", "24": "Maryland", "25": "Massachusetts", "26": "Michigan",
    "27": "Minnesota", "28": "Mississippi", "29": "Missouri", "30": "Montana",
    "31": "Nebraska", "32": "Nevada", "33": "New Hamsphire", "34": "New Jersey",
    "35": "New Mexico", "36": "New York", "37": "North Carolina", "38": "North Dakota",
    "39": "Ohio", "40": "Oklahoma", "41": "Oregon", "42": "Pennsylvania",
    "43": "Puerto Rico", "44": "Rhode Island", "45": "South Carolina",
    "46": "South Dakota", "47": "Tennessee", "48": "Texas", "49": "Utah",
    "50": "Vermont", "51": "Virginia", "52": "Virgin Islands", "53": "Washington",
    "54": "West Virginia", "55": "Wisconsin", "56": "Wyoming",
}
STATE = Codebook.from_mapping("state", STATE_NAMES, fallback="Unknown")

# Day of week as stored (1 = Sunday).
DAY_OF_WEEK = Codebook.build(
    "day_of_week",
    [
        ("1", "Sunday"), ("2", "Monday"), ("3", "Tuesday"), ("4", "Wednesday"),
        ("5", "Thursday"), ("6", "Friday"), ("7", "Saturday"), ("9", "Unknown"),
    ],
)

# Light condition by era.
LIGHT = Codebook.build(
    "light",
    [
        ("1", "Daylight"),
        ("2", None, 2008, "Dark"),
        ("2", 2009, None, "Dark-Not Lighted"),
        ("3", None, 2009, "Dark but Lighted"),
        ("3", 2010, None, "Dark-Lighted"),
        ("4", "Dawn"),
        ("5", "Dusk"),
        ("6", None, 1979, "Dark-Unknown Lighting"),
        ("6", 2009, None, "Dark-Unknown Lighting"),
        ("7", 2009, None, "Other"),
        ("8", "Other"),
        ("9", "Unknown"),
    ],
)

# Atmospheric (weather) condition by era.
WEATHER = Codebook.build(
    "weather",
    [
        ("0", "No Adverse Atmospheric Conditions"),
        ("1", None, 1979, "Clear"),
        ("1", 1980, 1981, "Normal"),
        ("1", 1982, 2006, "No Adverse Atmospheric Conditions"),
        ("1", 2007, 2009, "Clear/Cloud (No Adverse Conditions)"),
        ("1", 2010, None, "Clear"),
        ("2", None, 1981, "Rain"),
        ("2", 1982, 2009, "Rain(Mist)"),
        ("2", 2010, None, "Rain"),
        ("3", None, 1981, "Sleet"),
        ("3", 1982, 2009, "Sleet(Hail)"),
        ("3", 2010, None, "Sleet, Hail (Freezing Rain or Drizzle)"),
        ("4", "Snow"),
        ("5", None, 2006, "Fog"),
        ("5", 2007, None, "Fog, Smog, Smoke"),
        ("6", None, 2006, "Rain and Fog"),
        ("6", 2007, None, "Severe Crosswinds"),
        ("7", None, 1979, "Cloudy"),
        ("7", 1980, 2006, "Sleet and Fog"),
        ("7", 2007, None, "Blowing Sand, Soil, Dirt"),
        ("8", None, 2006, "Other: Smog, Smoke, Blowing Sand or Dust"),
        ("8", 2007, None, "Other"),
        ("10", "Cloudy"),
        ("11", "Blowing Snow"),
        ("12", "Freezing Rain or Drizzle"),
        ("98", "Not Reported"),
        ("9", "Unknown"),
        ("99", "Unknown"),
    ],
)

# Rural or urban class of the merged land-use / functional-class / rural-urban code.
# Code 1 meant urban until 1986 and rural afterwards (also when the year is unknown);
# code 2 stays rural in every year as the published marts have it.
RURAL_URBAN = Codebook.build(
    "rural_urban",
    [
        ("1", None, 1986, "Urban"),
        ("1", "Rural"),
        ("2", "Rural"),
        ("9", "Unknown"),
        ("19", "Unknown"),
        ("99", "Unknown"),
        ("3", "Rural"),
        ("4", "Rural"),
        ("5", "Rural"),
        ("6", None, 2014, "Rural"),
        ("6", 2015, None, "Trafficway Not in State Inventory"),
        ("11", "Urban"),
        ("12", "Urban"),
        ("13", "Urban"),
        ("14", "Urban"),
        ("15", "Urban"),
        ("16", None, 2014, "Urban"),
        ("8", 2015, None, "Not Reported"),
    ],
)
# Repair: from 2015 code 2 is urban.
RURAL_URBAN_REPAIRED = RURAL_URBAN.with_rules_first([("2", 2015, None, "Urban")])

# Type of intersection.
INTERSECTION = Codebook.build(
    "intersection",
    [
        ("1", "Not an Intersection"), ("2", "Four-Way Intersection"), ("3", "T-Intersection"),
        ("4", "Y-Intersection"), ("5", "Traffic Circle"), ("6", "Roundabout"),
        ("7", "Five-Point or More"), ("10", "L-Intersection"), ("11", "Other Intersection Type"),
        ("8", "Not Reported"), ("98", "Not Reported"), ("9", "Unknown"), ("99", "Unknown"),
    ],
)

# Manner of collision, recoded in 2002.
COLLISION = Codebook.build(
    "collision",
    [
        ("0", "Not Collision With Motor Vehicle in Transport"),
        ("1", None, 2001, "Rear-end"),
        ("2", None, 2001, "Head-on"),
        ("3", None, 2001, "Rear-to-Rear"),
        ("4", None, 2001, "Angle"),
        ("5", None, 2001, "Sideswipe, Same Direction"),
        ("6", None, 2001, "Sideswipe, Opposite Direction"),
        ("7", None, 2001, "Sideswipe (May be Same or Opposite Directoin)"),
        ("9", None, 2001, "Unknown"),
        ("1", 2002, None, "Front-to-Rear"),
        ("2", 2002, None, "Front-to-Front"),
        ("3", 2002, None, "Angle-Front-to-Side, Same Direction"),
        ("4", 2002, None, "Angle-Front-to-Side, Opposite Direction"),
        ("5", 2002, None, "Angle-Front-to-Side, Right Angle"),
        ("6", 2002, None, "Angle"),
        ("7", 2002, None, "Sideswipe-Same Direction"),
        ("8", 2002, None, "Sideswipe-Opposite Direction"),
        ("9", 2002, None, "Rear-to-Side"),
        ("10", 2002, None, "Rear-to-Rear"),
        ("11", 2002, None, "Other (End-Swipes and Others)"),
        ("98", 2002, None, "Not Reported"),
        ("99", "Unknown"),
    ],
)

# Route signing / trafficway class in three eras; unmatched codes give NULL.
ROUTE = Codebook.build(
    "route",
    [
        ("1", "Interstate"),
        ("2", None, 1980, "Other Limited Access"),
        ("3", None, 1980, "Other U.S. Route"),
        ("4", None, 1980, "Other State Route"),
        ("5", None, 1980, "Other Major Artery"),
        ("6", None, 1980, "County Road"),
        ("7", None, 1980, "Local Street"),
        ("8", None, 1980, "Other Road"),
        ("9", "Unknown"),
        ("2", 1981, 1986, "Other U.S. Route"),
        ("3", 1981, 1986, "Other State Route"),
        ("4", 1981, 1986, "County Road"),
        ("5", 1981, 1986, "Local Street"),
        ("8", 1981, 1986, "Other Road"),
        ("2", 1987, None, "U.S. Highway"),
        ("3", 1987, None, "State Highway"),
        ("4", 1987, None, "County Road"),
        ("5", 1987, None, "Local Street-Township"),
        ("6", 1987, None, "Local Street-Municipality"),
        ("7", 1987, None, "Local Street-Frontage Road"),
        ("8", 1987, None, "Other"),
    ],
    fallback=None,
)

# Relation to junction by era.  Code 19 reads Unknown (its later meaning is
# shadowed); code 8 with an unknown year reads Not Reported.
JUNCTION = Codebook.build(
    "junction",
    [
        ("1", "Non-Junction"),
        ("2", "Intersection"),
        ("10", "Intersection"),
        ("3", "Intersection-Related"),
        ("11", "Intersection-Related"),
        ("4", None, 1990, "Intersection Area"),
        ("4", 1991, 2009, "Driveway, Alley Access etc."),
        ("4", 2010, None, "Driveway Access"),
        ("5", None, 1990, "Driveway, Alley Access etc."),
        ("5", 1991, None, "Entrance/Exit Ramp Related"),
        ("6", None, 1990, "Entrance/Exit Ramp"),
        ("6", 1991, None, "Railway Grade Crossing"),
        ("7", None, 1990, "Railway Grade Crossing"),
        ("7", 1991, None, "Crossover Related"),
        ("8", None, 1990, "Crossover Related"),
        ("8", 1991, None, "Driveway Access Related"),
        ("9", "Unknown"),
        ("99", "Unknown"),
        ("19", "Unknown"),
        ("12", "Driveway Access"),
        ("13", "Entrance/Exit Ramp Related"),
        ("14", "Crossover Related"),
        ("15", "Other Location in Interchange"),
        ("16", "Shared-Use Path Trail/Crossing"),
        ("17", "Acceleration/Deceleration Lane"),
        ("18", "Through Roadway"),
        ("20", "Entrance/Exit Ramp"),
        ("8", "Not Reported"),
        ("98", "Not Reported"),
        ("0", "None"),
    ],
)

# Relation to trafficway (position of the crash relative to the road).
TRAFFICWAY = Codebook.build(
    "trafficway",
    [
        ("1", "On Roadway"), ("2", "On Shoulder"), ("3", "On Median"), ("4", "On Roadside"),
        ("5", "Outside Trafficway/Outside Right-of-Way"), ("6", "Off Roadway-Location Unknown"),
        ("7", "In Parking Lane/Zone"), ("8", "Gore"), ("10", "Separator"),
        ("11", "Continuous Left-Turn Lane"), ("12", "Pedestrian Refuge Island or Traffic Island"),
        ("98", "Not Reported"), ("9", "Unknown"), ("99", "Unknown"),
    ],
)

# Sex of the person.
SEX = Codebook.build("sex", [("1", "Male"), ("2", "Female"), ("8", "Not Reported"), ("9", "Unknown")])

# Race of the person.
RACE = Codebook.build(
    "race",
    [
        ("0", "Not a Fatality (Not Applicable)"), ("1", "White"), ("2", "Black"),
        ("3", "American Indian (Includes Alaska Native"), ("4", "Chinese"), ("5", "Japanese"),
        ("6", "Hawaiian (Includes Part-Hawaiian)"), ("7", "Filipino"), ("18", "Asian Indian"),
        ("19", "Other Indian (Includes South and Central America)"), ("28", "Korean"),
        ("38", "Samoan"), ("48", "Vietnamese"), ("58", "Guamanian"),
        ("68", "Other Asian or Pacific Islander"),
        ("78", "Combined Asian Pacific Islander (No Specific Race)"),
        ("97", "Multiple Races (Mixed)"), ("98", "All Other Races"), ("99", "Unknown"),
    ],
)

# Vehicle make; thirteen codes changed meaning in 1991 (to 1990 / from 1991 pairs).
MAKE = Codebook.build(
    "make",
    [
        ("1", "American Motors"), ("2", "Jeep"), ("3", "AM General"), ("6", "Chrysler"),
        ("7", "Dodge"), ("8", "Imperial"), ("9", "Plymouth"), ("10", "Eagle"), ("12", "Ford"),
        ("13", "Lincoln"), ("14", "Mercury"), ("18", "Buick"), ("19", "Cadillac"),
        ("20", "Chevrolet"), ("21", "Oldsmobile"), ("22", "Pontiac"), ("23", "GMC"),
        ("24", "Saturn"), ("25", "Grumman"), ("26", "Coda"), ("29", "Other Domestic"),
        ("30", "Volkswagen"), ("31", "Alfa Romeo"), ("32", "Audi"),
        ("33", "Austin/Austin-Healey"), ("34", "BMW"),
        ("35", None, 1990, "Datsun"), ("35", 1991, None, "Datsun/Nissan"),
        ("36", "Fiat"), ("37", "Honda"), ("38", "Isuzu"), ("39", "Jaguar"), ("40", "Lancia"),
        ("41", "Mazda"), ("42", "Mercedes-Benz"), ("43", "MG"), ("44", "Peugeot"),
        ("45", "Porsche"), ("46", "Renault"), ("47", "Saab"), ("48", "Subaru"),
        ("49", "Toyota"), ("50", "Triumph"), ("51", "Volvo"), ("52", "Mitsubishi"),
        ("53", "Suzuki"), ("54", "Acura"), ("55", "Hyundai"), ("56", "Merkur"),
        ("57", None, 1990, "Lexus"), ("57", 1991, None, "Yugo"),
        ("58", "Infinite"),
        ("59", None, 1990, "Other Imports"), ("59", 1991, None, "Lexus"),
        ("60", None, 1990, "BSA"), ("60", 1991, None, "Daihatsu"),
        ("61", None, 1990, "Ducati"), ("61", 1991, None, "Sterling"),
        ("62", None, 1990, "Harley-Davidson"), ("62", 1991, None, "Land Rover"),
        ("63", None, 1990, "Kawasaki"), ("63", 1991, None, "Kia"),
        ("64", None, 1990, "Moto Guzzi"), ("64", 1991, None, "Daewoo"),
        ("65", None, 1990, "Norton"), ("65", 1991, None, "Smart"),
        ("66", "Mahindra"),
        ("67", None, 1990, "Yamaha"), ("67", 1991, None, "Scion"),
        ("69", None, 1990, "Other Motor Cycle"), ("69", 1991, None, "Other Imports"),
        ("70", None, 1990, "Moped"), ("70", 1991, None, "BSA"),
        ("71", "Ducati"), ("72", "Harley-Davidson"), ("73", "Kawasaki"), ("74", "Moto Guzzi"),
        ("75", "Norton"), ("76", "Yamaha"), ("77", "Victory"), ("78", "Other Make Moped"),
        ("79", "Other Make Motored Cycle"), ("80", "Brockway"), ("81", "Diamond Reo/Reo"),
        ("82", "Freightliner"), ("83", "FWD"), ("84", "International Harvester"),
        ("85", "Kenworth"), ("86", "Mack"), ("87", "Peterbilt"),
        ("88", None, 1990, "White"), ("88", 1991, None, "Iveco/Magirus"),
        ("89", "White/Autocar, White/GMC"), ("90", "Bluebird"), ("91", "Eagle Coach"),
        ("92", "Gillig"), ("93", "MCI"), ("94", "Thomas Built"), ("95", "Other Truck/Bus"),
        ("97", "Not Reported"), ("98", "Other Make"), ("99", "Unknown Make"),
    ],
)

# Travel speed: the sentinels 97/98/99 were replaced by 997/998/999 in 2009.
TRAVEL_SPEED = Codebook.build(
    "travel_speed",
    [
        ("97", None, 2008, "> 96 mph"),
        ("98", None, 2008, "Not Reported"),
        ("99", None, 2008, "Unknown"),
        ("997", "> 151 mph"),
        ("998", "Not Reported"),
        ("999", "Unknown"),
    ],
)

# Corrected spellings applied by the repair option (published label -> corrected label).
REPAIRED_LABELS = {
    "New Hamsphire": "New Hampshire",
    "Sideswipe (May be Same or Opposite Directoin)": "Sideswipe (May be Same or Opposite Direction)",
    "American Indian (Includes Alaska Native": "American Indian (Includes Alaska Native)",
    "Infinite": "Infiniti",
}

CODEBOOKS = {
    "state": STATE,
    "day_of_week": DAY_OF_WEEK,
    "light": LIGHT,
    "weather": WEATHER,
    "rural_urban": RURAL_URBAN,
    "intersection": INTERSECTION,
    "collision": COLLISION,
    "route": ROUTE,
    "junction": JUNCTION,
    "trafficway": TRAFFICWAY,
    "sex": SEX,
    "race": RACE,
    "make": MAKE,
    "travel_speed": TRAVEL_SPEED,
}

__all__ = ["RAW", "CODEBOOKS", "REPAIRED_LABELS"] + [k.upper() for k in CODEBOOKS] + [
    "STATE_NAMES",
    "RURAL_URBAN_REPAIRED",
]
