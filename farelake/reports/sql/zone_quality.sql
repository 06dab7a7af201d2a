-- Null and duplicate ids in the zone list.
SELECT
    count(*) AS total_zones, count(*) - count(LocationID) AS null_ids,
    count(*) - count(DISTINCT [LocationID]) AS duplicate_ids
FROM zone_lookup
