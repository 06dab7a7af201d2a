-- One row per zone id, with the greatest of each of its names.
SELECT LocationID, max(borough) AS borough, max("zone") AS "zone", max(service_zone) AS service_zone
FROM silver_zones
WHERE LocationID IS NOT NULL
GROUP BY LocationID
