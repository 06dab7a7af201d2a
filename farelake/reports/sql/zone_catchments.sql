-- The zones that are connected through each zone's most frequent destination.
WITH RECURSIVE links AS (
    SELECT PULocationID AS LocationID, DOLocationID AS main_destination
    FROM silver_trips
    WHERE PULocationID <> DOLocationID
    GROUP BY PULocationID, DOLocationID
    QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY count(*) DESC, DOLocationID) = 1
), neighbors(member, neighbor) AS (
    SELECT LocationID, main_destination FROM links UNION SELECT main_destination, LocationID FROM links
), reached(LocationID, member) AS (
    SELECT DISTINCT id, id FROM (SELECT unnest([PULocationID, DOLocationID]) AS id FROM silver_trips)
    UNION
    SELECT LocationID, neighbor FROM reached JOIN neighbors USING (member)
)
SELECT LocationID, main_destination, min(member) AS catchment_id, count(*) AS catchment_zones
FROM reached LEFT JOIN links USING (LocationID)
GROUP BY LocationID, main_destination
