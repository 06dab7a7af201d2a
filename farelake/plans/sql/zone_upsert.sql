-- The zone dimension merged with the newer zone file.
WITH newer AS (
    SELECT
        LocationID, max(trim(Borough, ' ')) AS borough, max(trim("Zone", ' ')) AS "zone",
        max(trim(service_zone, ' ')) AS service_zone
    FROM bronze_zones
    WHERE LocationID IS NOT NULL
    GROUP BY LocationID
)
SELECT *, 'kept' AS action FROM zone_dimension ANTI JOIN newer USING (LocationID)
UNION ALL SELECT *, 'insert' FROM newer ANTI JOIN zone_dimension USING (LocationID)
UNION ALL SELECT *, 'unchanged' FROM (FROM newer INTERSECT FROM zone_dimension)
UNION ALL SELECT *, 'update' FROM (FROM newer EXCEPT FROM zone_dimension) SEMI JOIN zone_dimension USING (LocationID)
