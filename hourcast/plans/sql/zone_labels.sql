-- Display label per zone.
SELECT CAST(location_id AS INT) AS zone_id, zone_name, borough,
       coalesce(zone_name, 'nan') || ' (' || coalesce(borough, 'nan') || ')' AS label
FROM taxi_zones
