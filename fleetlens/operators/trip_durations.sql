-- Seconds from each clean reading's time to its ETA; NULL when unreadable.
WITH clean AS ({clean_readings})
SELECT vehicle_id, "timestamp", vehicle_type,
       CAST(floor(epoch({readable_eta})) - floor(epoch({readable_timestamp})) AS BIGINT) AS trip_duration
FROM clean
