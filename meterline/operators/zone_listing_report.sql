-- Every zone of the dimension with its name, service zone and borough name, by location id.
SELECT location_id, zone, service_zone, borough FROM zone_listing ORDER BY location_id
