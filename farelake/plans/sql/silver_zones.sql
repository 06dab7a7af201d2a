-- The zone list without spaces around its names.
SELECT LocationID, trim(Borough, ' ') AS borough, trim("Zone", ' ') AS "zone", trim(service_zone, ' ') AS service_zone
FROM zone_lookup
