-- Every distinct stored place with its 7-character geohash and its row count.
WITH places AS (
    SELECT latitude, longitude, count(*) AS readings,
           CAST(least(greatest(floor((longitude + 180.0) / 360.0 * 262144.0), 0), 262143) AS BIGINT) AS gx,
           CAST(least(greatest(floor((latitude + 90.0) / 180.0 * 131072.0), 0), 131071) AS BIGINT) AS gy
    FROM hourly_readings GROUP BY latitude, longitude
), coded AS (
    SELECT *,
           list_sum(list_transform(range(35), lambda i:
               CASE WHEN i % 2 = 0 THEN (gx >> (17 - i // 2)) & 1 ELSE (gy >> (16 - i // 2)) & 1 END
               << (34 - i))) AS gcode
    FROM places
)
SELECT latitude, longitude,
       array_to_string(list_transform(range(7), lambda j:
           substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> (30 - 5 * j)) & 31) + 1 AS INTEGER), 1)), '')
           AS geohash,
       readings
FROM coded
