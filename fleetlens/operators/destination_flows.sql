-- Readings and distinct vehicles per origin and destination district and city.
WITH clean AS ({clean_readings}),
flows AS (
    SELECT district AS from_district, city AS from_city, vehicle_id,
           CASE WHEN json_type(doc, '$.estimated_time_of_arrival') = 'OBJECT'
                     AND json_type(doc, '$.estimated_time_of_arrival.destination') = 'OBJECT'
                     AND json_type(doc, '$.estimated_time_of_arrival.destination.district') = 'VARCHAR'
                THEN json_extract_string(doc, '$.estimated_time_of_arrival.destination.district') END AS to_district,
           CASE WHEN json_type(doc, '$.estimated_time_of_arrival') = 'OBJECT'
                     AND json_type(doc, '$.estimated_time_of_arrival.destination') = 'OBJECT'
                     AND json_type(doc, '$.estimated_time_of_arrival.destination.city') = 'VARCHAR'
                THEN json_extract_string(doc, '$.estimated_time_of_arrival.destination.city') END AS to_city
    FROM clean
)
SELECT from_district, from_city, to_district, to_city, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
FROM flows
GROUP BY 1, 2, 3, 4
