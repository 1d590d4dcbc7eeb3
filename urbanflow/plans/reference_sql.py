"""Reference SQL for the jobs, for DuckDB over the input tables registered as views.

Each statement states what a job returns in plain SQL, written independently
of the Spark plans (brute force where the job is clever, for example the
nearest-address search compares every pair).  The tests run both and compare
the results as multisets.  Shared steps are common table expressions that the
statements compose.
"""

from __future__ import annotations

# --- parking snapshots ------------------------------------------------------------

_FILES = r"""
ent AS (
  SELECT *, regexp_extract(file_name, '([0-9]{14})\.json$', 1) AS stamp_text FROM bay_snapshots
),
files AS (
  SELECT file_name, any_value(stamp_text) AS stamp_text, count(*) AS entity_count,
         min(landed_at) AS landed_at,
         bool_or(address IS NULL OR address.value IS NULL OR location IS NULL OR location.value IS NULL
                 OR coalesce(len(location.value.coordinates), 0) < 2
                 OR coalesce(len(allowedVehicleType.value) = 0, false)) AS malformed
  FROM ent GROUP BY file_name
),
stamped AS (
  SELECT *, try_strptime(stamp_text, '%Y%m%d%H%M%S') AS stamp FROM files
),
file_status AS (
  SELECT file_name, stamp, entity_count, landed_at,
         CASE WHEN stamp IS NULL THEN 'unstamped'
              WHEN file_name < max(file_name) OVER (PARTITION BY stamp) THEN 'superseded'
              WHEN malformed THEN 'malformed_entity'
              ELSE 'read' END AS status
  FROM stamped
)"""

_READINGS = _FILES + r""",
readings AS (
  SELECT e.file_name, e.file_pos, e.id,
         e.address.value.streetAddress AS street_address,
         e.allowedVehicleType.value[1] AS allowed_vehicle_type,
         e.availableSpotNumber.value AS available_spot_number,
         e.dataProvider.value AS data_provider,
         e.description.value AS description,
         e.location.value.coordinates[2] AS latitude,
         e.location.value.coordinates[1] AS longitude,
         e.occupiedSpotNumber.value AS occupied_spot_number,
         e.totalSpotNumber.value AS total_spot_number,
         s.stamp AS date
  FROM ent e JOIN file_status s USING (file_name)
  WHERE s.status = 'read'
),
perc AS (
  SELECT *, CAST(occupied_spot_number AS DOUBLE) / CAST(nullif(total_spot_number, 0) AS DOUBLE) * 100.0 AS occupied_perc
  FROM readings
)"""

_POINT_AREAS = _READINGS + r""",
capacity AS (
  SELECT latitude, longitude,
         first(total_spot_number ORDER BY date, file_pos) FILTER (WHERE total_spot_number IS NOT NULL) AS total_spot_number
  FROM readings GROUP BY latitude, longitude
),
points AS (SELECT DISTINCT latitude, longitude FROM readings),
pairs AS (
  SELECT p.latitude, p.longitude, g.point_id, g.street_address, g.postcode,
         2 * 6371000.0 * asin(sqrt(pow(sin(radians(g.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - p.longitude) / 2), 2))) AS distance_m
  FROM points p, parking_gazetteer g
),
nearest AS (
  SELECT p.latitude, p.longitude, b.point_id, b.street_address, b.postcode, b.distance_m
  FROM points p LEFT JOIN (
    SELECT latitude, longitude,
           arg_min(point_id, (distance_m, point_id)) AS point_id,
           arg_min(street_address, (distance_m, point_id)) AS street_address,
           arg_min(postcode, (distance_m, point_id)) AS postcode,
           min(distance_m) AS distance_m
    FROM pairs WHERE distance_m <= 100 GROUP BY latitude, longitude
  ) b ON p.latitude = b.latitude AND p.longitude = b.longitude
),
lookup AS (
  SELECT codigo_postal,
         arg_min(concelho, (concelho IS NULL, concelho, freguesia_final IS NULL, freguesia_final)) AS concelho,
         arg_min(freguesia_final, (concelho IS NULL, concelho, freguesia_final IS NULL, freguesia_final)) AS freguesia
  FROM postcode_areas GROUP BY codigo_postal
),
point_areas AS (
  SELECT c.latitude, c.longitude, c.total_spot_number,
         CASE WHEN regexp_full_match(replace(n.postcode, '-', ''), '[0-9]{1,9}')
              THEN CAST(replace(n.postcode, '-', '') AS INTEGER) END AS postal_code,
         l.concelho, l.freguesia
  FROM capacity c
  LEFT JOIN nearest n ON c.latitude = n.latitude AND c.longitude = n.longitude
  LEFT JOIN lookup l ON l.codigo_postal = (CASE WHEN regexp_full_match(replace(n.postcode, '-', ''), '[0-9]{1,9}')
              THEN CAST(replace(n.postcode, '-', '') AS INTEGER) END)
)"""

_PROCESSED = _POINT_AREAS + r""",
rolled AS (
  SELECT id, street_address, latitude, longitude, date, file_pos,
         avg(occupied_spot_number) OVER w AS occupied_spot_number_mean,
         CAST(max(occupied_spot_number) OVER w AS DOUBLE) AS occupied_spot_number_max,
         CAST(min(occupied_spot_number) OVER w AS DOUBLE) AS occupied_spot_number_min,
         avg(occupied_perc) OVER w AS occupied_perc_mean,
         max(occupied_perc) OVER w AS occupied_perc_max,
         min(occupied_perc) OVER w AS occupied_perc_min
  FROM perc
  WHERE id IS NOT NULL AND street_address IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY id, street_address, latitude, longitude ORDER BY date, file_pos
               ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
),
processed_fp AS (
  SELECT r.id, r.street_address, r.latitude, r.longitude, r.date,
         r.occupied_spot_number_mean, r.occupied_spot_number_max, r.occupied_spot_number_min,
         r.occupied_perc_mean, r.occupied_perc_max, r.occupied_perc_min,
         a.concelho, a.freguesia, a.total_spot_number, r.file_pos
  FROM rolled r LEFT JOIN point_areas a ON r.latitude = a.latitude AND r.longitude = a.longitude
),
processed AS (
  SELECT * EXCLUDE (file_pos) FROM processed_fp
)"""

# The processed occupancy table as a WITH clause (tables ``processed`` and
# ``processed_fp``), for statements built on it.
PROCESSED_CTE = "WITH " + _PROCESSED

SNAPSHOT_READINGS = "WITH " + _READINGS + "\nSELECT * FROM readings"

SNAPSHOT_QUARANTINE = "WITH " + _FILES + """
SELECT file_name, status AS reason, entity_count FROM file_status
WHERE status IN ('unstamped', 'malformed_entity')"""

SNAPSHOT_FILE_STATUS = "WITH " + _FILES + """
SELECT file_name, stamp, status, entity_count, landed_at FROM file_status"""

TWO_WHEEL_ENTITIES = """
SELECT file_name, file_pos, id, type FROM bay_snapshots
WHERE type = 'OnStreetParking' AND coalesce(list_contains(allowedVehicleType.value, 'twoWheeledVehicle'), false)"""

OCCUPANCY_PERCENT = "WITH " + _READINGS + "\nSELECT file_name, file_pos, occupied_perc FROM perc"

DEDUPLICATED_READINGS = "WITH " + _READINGS + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY file_pos) AS rn FROM readings WHERE id IS NOT NULL
) WHERE rn = 1
UNION ALL SELECT * FROM readings WHERE id IS NULL"""

NEAREST_FREE_BAY = "WITH " + _READINGS + """,
known AS (
  SELECT id, date, latitude, longitude, total_spot_number - occupied_spot_number AS free_spots
  FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY file_pos) AS rn FROM readings WHERE id IS NOT NULL)
  WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL AND occupied_spot_number IS NOT NULL AND total_spot_number > 0
),
pairs AS (
  SELECT a.id, a.date, b.id AS free_bay_id, b.free_spots,
         2 * 6371000.0 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS m
  FROM known a JOIN known b ON a.date = b.date AND a.free_spots <= 0 AND b.free_spots > 0
),
best AS (
  SELECT * FROM pairs WHERE m <= 500 QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY m, free_bay_id) = 1
)
SELECT k.id, k.date, b.free_bay_id, b.m AS distance_m, b.free_spots
FROM known k LEFT JOIN best b ON k.id = b.id AND k.date = b.date WHERE k.free_spots <= 0"""

ROLLING_OCCUPANCY = "WITH " + _PROCESSED + """
SELECT id, street_address, latitude, longitude, date, file_pos,
       occupied_spot_number_mean, occupied_spot_number_max, occupied_spot_number_min,
       occupied_perc_mean, occupied_perc_max, occupied_perc_min
FROM rolled"""

LOCATION_CAPACITY = "WITH " + _POINT_AREAS + "\nSELECT * FROM capacity"

NEAREST_ADDRESS_POSTCODE = "WITH " + _POINT_AREAS + "\nSELECT * FROM nearest"

POINT_AREAS = "WITH " + _POINT_AREAS + "\nSELECT * FROM point_areas"

POSTCODE_NUMBER = """
SELECT point_id, postcode,
       CASE WHEN regexp_full_match(replace(postcode, '-', ''), '[0-9]{1,9}')
            THEN CAST(replace(postcode, '-', '') AS INTEGER) END AS postal_code
FROM parking_gazetteer"""

POSTCODE_AREA_LOOKUP = "WITH " + _POINT_AREAS + "\nSELECT * FROM lookup"

POSTCODE_RANGE_AREAS = """
WITH intervals AS (
  SELECT lo, hi, min(priority) AS rank, arg_max(concelho, priority) AS concelho, arg_max(freguesia, priority) AS freguesia
  FROM postcode_ranges GROUP BY lo, hi
),
coded AS (
  SELECT point_id, CASE WHEN regexp_full_match(replace(postcode, '-', ''), '[0-9]{1,9}')
            THEN CAST(replace(postcode, '-', '') AS INTEGER) END AS postal_code
  FROM parking_gazetteer
)
SELECT c.point_id, c.postal_code,
       arg_min(i.concelho, i.rank) AS concelho, arg_min(i.freguesia, i.rank) AS freguesia
FROM coded c LEFT JOIN intervals i ON c.postal_code BETWEEN i.lo AND i.hi
GROUP BY c.point_id, c.postal_code"""

AREA_OVERRIDES_APPLIED = "WITH " + _POINT_AREAS + """
SELECT a.latitude, a.longitude, a.total_spot_number, a.postal_code,
       CASE WHEN o.latitude IS NOT NULL THEN o.concelho ELSE a.concelho END AS concelho,
       CASE WHEN o.latitude IS NOT NULL THEN o.freguesia ELSE a.freguesia END AS freguesia
FROM point_areas a LEFT JOIN (SELECT DISTINCT * FROM area_overrides) o
  ON a.latitude = o.latitude AND a.longitude = o.longitude"""

UNRESOLVED_LOCATIONS = "WITH " + _POINT_AREAS + """
SELECT a.latitude, a.longitude,
       (SELECT count(*) FROM readings r WHERE r.latitude = a.latitude AND r.longitude = a.longitude) AS readings
FROM point_areas a WHERE a.freguesia IS NULL OR a.freguesia = ''"""

SNAPSHOT_SUMMARY = "WITH " + _POINT_AREAS + """
SELECT p.id, p.date, p.street_address, p.latitude, p.longitude, a.concelho, a.freguesia, a.postal_code,
       avg(p.occupied_spot_number) AS occupied_spot_number_mean,
       avg(p.occupied_perc) AS occupied_perc_mean,
       max(p.occupied_spot_number) AS occupied_spot_number_max,
       min(p.occupied_spot_number) AS occupied_spot_number_min,
       first(p.total_spot_number ORDER BY p.file_pos) FILTER (WHERE p.total_spot_number IS NOT NULL) AS total_spot_number
FROM perc p LEFT JOIN point_areas a ON p.latitude = a.latitude AND p.longitude = a.longitude
WHERE p.id IS NOT NULL AND p.street_address IS NOT NULL AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
GROUP BY ALL"""

SPOT_MEAN_MEDIAN = "WITH " + _READINGS + """
SELECT trim(description, ' ') AS description, latitude, longitude,
       avg(available_spot_number) AS mean_available_spots,
       avg(occupied_spot_number) AS mean_occupied_spots,
       quantile_cont(available_spot_number, 0.5) AS median_available_spots,
       quantile_cont(occupied_spot_number, 0.5) AS median_occupied_spots
FROM readings GROUP BY ALL"""

COLUMN_PROFILE = "WITH " + _READINGS + """,
long AS (
  UNPIVOT (SELECT CAST(available_spot_number AS DOUBLE) AS available_spot_number,
                  CAST(occupied_spot_number AS DOUBLE) AS occupied_spot_number,
                  CAST(total_spot_number AS DOUBLE) AS total_spot_number,
                  latitude, longitude FROM readings)
  ON available_spot_number, occupied_spot_number, total_spot_number, latitude, longitude
  INTO NAME column_name VALUE v
),
names AS (
  SELECT * FROM (VALUES ('available_spot_number'), ('occupied_spot_number'), ('total_spot_number'),
                        ('latitude'), ('longitude')) t(column_name)
)
SELECT n.column_name, count(l.v) AS count, avg(l.v) AS mean, stddev_samp(l.v) AS stddev, min(l.v) AS min,
       quantile_cont(l.v, 0.25) AS p25, quantile_cont(l.v, 0.5) AS p50, quantile_cont(l.v, 0.75) AS p75,
       max(l.v) AS max
FROM names n LEFT JOIN long l ON l.column_name = n.column_name GROUP BY n.column_name"""

PARKING_OCCUPANCY = "WITH " + _PROCESSED + "\nSELECT * FROM processed"

DAILY_LOCATION_OCCUPANCY = "WITH " + _PROCESSED + """
SELECT latitude, longitude, CAST(date AS DATE) AS day, min(concelho) AS concelho, min(freguesia) AS freguesia,
       avg(occupied_spot_number_mean) AS mean_occupation, avg(occupied_perc_mean) AS percent_occupation,
       min(occupied_spot_number_min) AS min_occupation, max(occupied_spot_number_max) AS max_occupation,
       min(total_spot_number) AS total_spot_number, count(*) AS observations
FROM processed GROUP BY latitude, longitude, CAST(date AS DATE)"""

PARISH_HOURLY_OCCUPANCY = "WITH " + _PROCESSED + """
SELECT concelho, freguesia, date_trunc('hour', date) AS hour_start,
       avg(occupied_perc_mean) AS avg_occupation, max(occupied_perc_max) AS max_occupation,
       count(*) AS observations, count(DISTINCT id) AS bays
FROM processed GROUP BY ALL"""

# --- stored geocoder answers ------------------------------------------------------------

_PRIMARY = r"""
primary_fields AS (
  SELECT DISTINCT latitude, longitude,
         coalesce(nullif(address.postcode, ''), '') AS postcode,
         coalesce(nullif(address.city, ''), nullif(address.county, ''), '') AS concelho,
         coalesce(nullif(address.city_district, ''), nullif(address.suburb, ''), nullif(address.town, ''), '') AS freguesia
  FROM geocode_cache WHERE provider = 'primary'
),
secondary AS (
  SELECT DISTINCT latitude, longitude, address_components FROM geocode_cache WHERE provider = 'secondary'
),
tagged AS (
  SELECT latitude, longitude, 1 AS variant,
         list_transform(address_components, lambda c: {'field':
           CASE WHEN coalesce(list_contains(c.types, 'sublocality_level_1'), false)
                  OR coalesce(list_contains(c.types, 'locality'), false) THEN 'freguesia'
                WHEN coalesce(list_contains(c.types, 'administrative_area_level_2'), false) THEN 'concelho'
                WHEN coalesce(list_contains(c.types, 'postal_code'), false) THEN 'postcode' END,
           'value': c.long_name}) AS t
  FROM secondary
  UNION ALL
  SELECT latitude, longitude, 2 AS variant,
         list_transform(address_components, lambda c: {'field':
           CASE WHEN coalesce(list_contains(c.types, 'administrative_area_level_3'), false)
                 AND coalesce(list_contains(c.types, 'political'), false) THEN 'freguesia'
                WHEN coalesce(list_contains(c.types, 'administrative_area_level_2'), false)
                 AND coalesce(list_contains(c.types, 'political'), false) THEN 'concelho'
                WHEN coalesce(list_contains(c.types, 'postal_code'), false) THEN 'postcode' END,
           'value': c.long_name}) AS t
  FROM secondary
),
component_areas AS (
  SELECT latitude, longitude, variant,
         CASE WHEN coalesce(len(list_filter(t, lambda x: x.field = 'postcode')), 0) > 0
              THEN list_filter(t, lambda x: x.field = 'postcode')[-1].value ELSE '' END AS postcode,
         CASE WHEN coalesce(len(list_filter(t, lambda x: x.field = 'concelho')), 0) > 0
              THEN list_filter(t, lambda x: x.field = 'concelho')[-1].value ELSE '' END AS concelho,
         CASE WHEN coalesce(len(list_filter(t, lambda x: x.field = 'freguesia')), 0) > 0
              THEN list_filter(t, lambda x: x.field = 'freguesia')[-1].value ELSE '' END AS freguesia
  FROM tagged
)"""

GEOCODER_ADDRESS_FIELDS = "WITH " + _PRIMARY + "\nSELECT * FROM primary_fields"

GEOCODER_COMPONENT_AREAS = "WITH " + _PRIMARY + "\nSELECT * FROM component_areas"

_FALLBACK = _READINGS + "," + _PRIMARY + r""",
fallback AS (
  SELECT c.latitude, c.longitude,
         CASE WHEN p.latitude IS NOT NULL AND p.postcode <> '' AND p.concelho <> '' AND p.freguesia <> '' THEN 'primary'
              WHEN s.latitude IS NOT NULL THEN 'secondary' ELSE 'none' END AS provider,
         p.postcode AS pp, p.concelho AS pc, p.freguesia AS pf, s.postcode AS sp, s.concelho AS sc, s.freguesia AS sf
  FROM (SELECT DISTINCT latitude, longitude FROM readings) c
  LEFT JOIN primary_fields p ON c.latitude = p.latitude AND c.longitude = p.longitude
  LEFT JOIN (SELECT * FROM component_areas WHERE variant = 1) s ON c.latitude = s.latitude AND c.longitude = s.longitude
),
fallback_fields AS (
  SELECT latitude, longitude, provider,
         CASE provider WHEN 'primary' THEN pp WHEN 'secondary' THEN sp ELSE '' END AS postcode,
         CASE provider WHEN 'primary' THEN pc WHEN 'secondary' THEN sc ELSE '' END AS concelho,
         CASE provider WHEN 'primary' THEN pf WHEN 'secondary' THEN sf ELSE '' END AS freguesia
  FROM fallback
)"""

GEOCODE_WITH_FALLBACK = "WITH " + _FALLBACK + "\nSELECT * FROM fallback_fields"

PROVIDER_COUNTS = "WITH " + _FALLBACK + """
SELECT f.provider, count(*) AS readings
FROM readings r JOIN fallback_fields f ON r.latitude = f.latitude AND r.longitude = f.longitude
GROUP BY f.provider"""

ADDRESS_GEOCODE_RETRY = "WITH " + _POINT_AREAS + "," + _PRIMARY + r""",
norm_gaz AS (
  SELECT trim(regexp_replace(replace(lower(street_address), ',', ''), '\s+', ' ', 'g')) AS addr,
         arg_min(postcode, point_id) AS postcode
  FROM parking_gazetteer GROUP BY 1
),
retry AS (
  SELECT g.addr, coalesce(g.postcode, '') AS postcode, coalesce(l.concelho, '') AS concelho, coalesce(l.freguesia, '') AS freguesia
  FROM norm_gaz g LEFT JOIN lookup l ON l.codigo_postal = (CASE WHEN regexp_full_match(replace(g.postcode, '-', ''), '[0-9]{1,9}')
              THEN CAST(replace(g.postcode, '-', '') AS INTEGER) END)
),
keys AS (SELECT DISTINCT latitude, longitude, street_address FROM readings)
SELECT k.latitude, k.longitude, k.street_address,
       CASE WHEN coalesce(p.freguesia, '') = '' THEN 'address' ELSE 'coordinate' END AS source,
       CASE WHEN coalesce(p.freguesia, '') = '' THEN coalesce(r.postcode, '') ELSE p.postcode END AS postcode,
       CASE WHEN coalesce(p.freguesia, '') = '' THEN coalesce(r.concelho, '') ELSE p.concelho END AS concelho,
       CASE WHEN coalesce(p.freguesia, '') = '' THEN coalesce(r.freguesia, '') ELSE p.freguesia END AS freguesia
FROM keys k
LEFT JOIN primary_fields p ON k.latitude = p.latitude AND k.longitude = p.longitude
LEFT JOIN retry r ON r.addr = trim(regexp_replace(replace(lower(k.street_address), ',', ''), '\s+', ' ', 'g'))"""

# --- air quality ------------------------------------------------------------------

_AIR = r"""
complete AS (
  SELECT sheet_row, coalesce(CAST(name AS VARCHAR), 'nan') AS Location_ID,
         CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour,
         latitude, longitude, no2, o3, ox, pm1, pm10, pm25, co
  FROM air_readings
  WHERE timestamp IS NOT NULL
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3)
    AND ox IS NOT NULL AND NOT isnan(ox) AND pm1 IS NOT NULL AND NOT isnan(pm1)
    AND pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25)
    AND co IS NOT NULL AND NOT isnan(co)
)"""

AIR_COMPLETE_READINGS = "WITH " + _AIR + "\nSELECT * FROM complete"

AIR_QUALITY_HOURLY = "WITH " + _AIR + """
SELECT row_number() OVER (ORDER BY date, hour, Location_ID) - 1 AS ID, Location_ID, date, hour,
       arg_min(latitude, sheet_row) AS latitude, arg_min(longitude, sheet_row) AS longitude,
       avg(no2) AS no2_mean_hour, avg(o3) AS o3_mean_hour, avg(ox) AS ox_mean_hour, avg(pm1) AS pm1_mean_hour,
       avg(pm10) AS pm10_mean_hour, avg(pm25) AS pm25_mean_hour, avg(co) AS co_mean_hour
FROM complete GROUP BY date, hour, Location_ID"""

AIR_QUALITY_DAILY = "WITH " + _AIR + """
SELECT row_number() OVER (ORDER BY min(sheet_row)) - 1 AS ID, Location_ID, date,
       arg_min(latitude, sheet_row) AS latitude, arg_min(longitude, sheet_row) AS longitude,
       min(no2) AS no2_min_day, min(o3) AS o3_min_day, min(ox) AS ox_min_day, min(pm1) AS pm1_min_day,
       min(pm10) AS pm10_min_day, min(pm25) AS pm25_min_day, min(co) AS co_min_day,
       max(no2) AS no2_max_day, max(o3) AS o3_max_day, max(ox) AS ox_max_day, max(pm1) AS pm1_max_day,
       max(pm10) AS pm10_max_day, max(pm25) AS pm25_max_day, max(co) AS co_max_day
FROM complete GROUP BY date, Location_ID"""

AIR_GROUP_STATS_ATTACHED = "WITH " + _AIR + """
SELECT sheet_row, Location_ID, date, hour,
       no2, avg(no2) OVER (PARTITION BY Location_ID, date, hour) AS no2_mean_hour,
       min(no2) OVER (PARTITION BY Location_ID, date) AS no2_min_day,
       max(no2) OVER (PARTITION BY Location_ID, date) AS no2_max_day,
       pm25, avg(pm25) OVER (PARTITION BY Location_ID, date, hour) AS pm25_mean_hour,
       min(pm25) OVER (PARTITION BY Location_ID, date) AS pm25_min_day,
       max(pm25) OVER (PARTITION BY Location_ID, date) AS pm25_max_day
FROM complete"""

AIR_FIRST_PER_STATION_DAY = "WITH " + _AIR + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Location_ID, date ORDER BY sheet_row) AS rn FROM complete
) WHERE rn = 1"""

# --- transit -------------------------------------------------------------------------

AIR_LIMIT_EXCEEDANCES = "WITH " + _AIR + """,
hours AS (
  SELECT Location_ID, date, date + hour * INTERVAL 1 HOUR AS clock, avg(no2) AS no2, avg(pm10) AS pm10, avg(o3) AS o3
  FROM complete GROUP BY Location_ID, date, hour
),
days AS (
  SELECT h.Location_ID, h.date, max(h.no2) AS no2_max_hour, avg(h.pm10) AS pm10_day,
         max((SELECT avg(p.o3) FROM hours p WHERE p.Location_ID = h.Location_ID
              AND p.clock BETWEEN h.clock - INTERVAL 7 HOUR AND h.clock)) AS o3_max_8h
  FROM hours h GROUP BY h.Location_ID, h.date
)
SELECT *, (no2_max_hour > 200.000001)::INT + (pm10_day > 50.000001)::INT + (o3_max_8h > 120.000001)::INT AS limits_exceeded
FROM days"""

_TRANSIT = r"""
services AS (
  SELECT service_id,
         CASE WHEN monday = 1 THEN 'U' ELSE '' END || CASE WHEN saturday = 1 THEN 'S' ELSE '' END
         || CASE WHEN sunday = 1 THEN 'D' ELSE '' END AS weekclassifier
  FROM service_calendar
),
classified AS (
  SELECT t.*, CASE WHEN t.feed = 'bus' THEN
                CASE split_part_or_null WHEN 'I' THEN 'U' WHEN 'J' THEN 'S' WHEN 'K' THEN 'D' ELSE split_part_or_null END
              ELSE s.weekclassifier END AS weekclassifier
  FROM (SELECT *, CASE WHEN len(string_split(trip_id, '_')) >= 3 THEN string_split(trip_id, '_')[3] END AS split_part_or_null
        FROM stop_times) t
  LEFT JOIN services s ON t.feed = 'metro' AND regexp_replace(t.trip_id, '[0-9]', '', 'g') = s.service_id
  WHERE t.feed = 'bus' OR s.service_id IS NOT NULL
),
stops AS (SELECT DISTINCT ON (feed, stop_id) * FROM transit_stops),
departures AS (
  SELECT c.feed, c.trip_id, c.stop_sequence, c.weekclassifier, c.departure_time, s.stop_name, s.stop_lat, s.stop_lon
  FROM classified c JOIN stops s ON c.feed = s.feed AND c.stop_id = s.stop_id
),
stop_points AS (SELECT DISTINCT stop_lat, stop_lon FROM transit_stops),
stop_pairs AS (
  SELECT p.stop_lat, p.stop_lon, g.point_id, g.postcode,
         2 * 6371000.0 * asin(sqrt(pow(sin(radians(g.latitude - p.stop_lat) / 2), 2)
           + cos(radians(p.stop_lat)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - p.stop_lon) / 2), 2))) AS d
  FROM stop_points p, parking_gazetteer g
),
stop_nearest AS (
  SELECT p.stop_lat, p.stop_lon, b.point_id,
         CASE WHEN regexp_full_match(replace(b.postcode, '-', ''), '[0-9]{1,9}')
              THEN CAST(replace(b.postcode, '-', '') AS INTEGER) END AS postcode
  FROM stop_points p LEFT JOIN (
    SELECT stop_lat, stop_lon, arg_min(point_id, (d, point_id)) AS point_id, arg_min(postcode, (d, point_id)) AS postcode
    FROM stop_pairs WHERE d <= 100 GROUP BY stop_lat, stop_lon
  ) b ON p.stop_lat = b.stop_lat AND p.stop_lon = b.stop_lon
),
lookup AS (
  SELECT codigo_postal,
         arg_min(concelho, (concelho IS NULL, concelho, freguesia_final IS NULL, freguesia_final)) AS concelho,
         arg_min(freguesia_final, (concelho IS NULL, concelho, freguesia_final IS NULL, freguesia_final)) AS freguesia
  FROM postcode_areas GROUP BY codigo_postal
),
stop_areas AS (
  SELECT n.stop_lat, n.stop_lon, n.point_id, n.postcode, l.concelho, l.freguesia
  FROM stop_nearest n LEFT JOIN lookup l ON l.codigo_postal = n.postcode
),
frequency AS (
  SELECT d.weekclassifier, d.day_night, d.feed AS bus_metro_flag, d.stop_lat, d.stop_lon, a.postcode, d.stop_name,
         count(*) AS count, any_value(a.concelho) AS concelho, any_value(a.freguesia) AS freguesia
  FROM (SELECT *, CASE WHEN regexp_full_match(replace(departure_time, ':', ''), '[0-9]{1,18}') THEN
                    CASE WHEN CAST(replace(departure_time, ':', '') AS BIGINT) BETWEEN 60000 AND 220000 THEN 'day' ELSE 'night' END
                  END AS day_night FROM departures) d
  LEFT JOIN stop_areas a ON d.stop_lat = a.stop_lat AND d.stop_lon = a.stop_lon
  WHERE d.day_night IS NOT NULL AND d.stop_name IS NOT NULL AND d.weekclassifier IS NOT NULL
  GROUP BY d.weekclassifier, d.day_night, d.feed, d.stop_lat, d.stop_lon, a.postcode, d.stop_name
)"""

BUS_DAY_TYPES = """
SELECT trip_id, string_split(trip_id, '_')[1] AS line, day_code,
       CASE day_code WHEN 'I' THEN 'U' WHEN 'J' THEN 'S' WHEN 'K' THEN 'D' ELSE day_code END AS weekclassifier
FROM (SELECT DISTINCT trip_id, CASE WHEN len(string_split(trip_id, '_')) >= 3 THEN string_split(trip_id, '_')[3] END AS day_code
      FROM stop_times WHERE feed = 'bus')"""

METRO_DAY_TYPES = "WITH " + _TRANSIT + """
SELECT t.trip_id, regexp_replace(t.trip_id, '[0-9]', '', 'g') AS service_key, s.weekclassifier
FROM (SELECT DISTINCT trip_id FROM stop_times WHERE feed = 'metro') t
JOIN services s ON regexp_replace(t.trip_id, '[0-9]', '', 'g') = s.service_id"""

DEPARTURE_DAY_NIGHT = """
SELECT departure_time,
       CASE WHEN regexp_full_match(replace(departure_time, ':', ''), '[0-9]{1,18}') THEN
         CASE WHEN CAST(replace(departure_time, ':', '') AS BIGINT) BETWEEN 60000 AND 220000 THEN 'day' ELSE 'night' END
       END AS day_night
FROM (SELECT DISTINCT departure_time FROM stop_times)"""

STOP_DEPARTURES = "WITH " + _TRANSIT + "\nSELECT * FROM departures"

STOP_POSTCODES = "WITH " + _TRANSIT + "\nSELECT * FROM stop_areas"

TRANSIT_FREQUENCY = "WITH " + _TRANSIT + "\nSELECT * FROM frequency"

PARKING_TRANSIT_ACCESS = "WITH " + _POINT_AREAS + "," + _TRANSIT.replace("lookup AS", "lookup_t AS").replace("JOIN lookup l", "JOIN lookup_t l") + """,
weekday AS (
  SELECT t.feed, t.stop_id FROM stop_times t
  LEFT JOIN services s ON t.feed = 'metro' AND regexp_replace(t.trip_id, '[0-9]', '', 'g') = s.service_id
  WHERE CASE WHEN t.feed = 'metro' THEN s.weekclassifier LIKE '%U%' WHEN len(string_split(t.trip_id, '_')) >= 3
             THEN replace(string_split(t.trip_id, '_')[3], 'I', 'U') LIKE '%U%' END
),
near AS (
  SELECT * FROM (
    SELECT c.latitude, c.longitude, s.feed, s.stop_id,
           2 * 6371000.0 * asin(sqrt(pow(sin(radians(s.stop_lat - c.latitude) / 2), 2)
             + cos(radians(c.latitude)) * cos(radians(s.stop_lat)) * pow(sin(radians(s.stop_lon - c.longitude) / 2), 2))) AS m
    FROM capacity c, transit_stops s)
  WHERE m <= 500
)
SELECT c.latitude, c.longitude, c.total_spot_number,
       (SELECT count(*) FROM near n WHERE n.latitude = c.latitude AND n.longitude = c.longitude) AS stops,
       (SELECT min(m) FROM near n WHERE n.latitude = c.latitude AND n.longitude = c.longitude) AS nearest_stop_m,
       (SELECT count(*) FROM near n JOIN weekday w USING (feed, stop_id)
        WHERE n.latitude = c.latitude AND n.longitude = c.longitude) AS weekday_departures
FROM capacity c"""

SOURCE_QUALITY_REPORT = "WITH " + _AIR + """
SELECT 'bay_snapshots' AS source, count(*) AS row_count, count(id) - count(DISTINCT CASE WHEN id IS NOT NULL THEN (file_name, id) END) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL OR address.value.streetAddress IS NULL OR location.value.coordinates[1] IS NULL
                        OR location.value.coordinates[2] IS NULL) AS incomplete_rows,
       count(*) FILTER (WHERE NOT location.value.coordinates[2] BETWEEN -90 AND 90
                        OR NOT location.value.coordinates[1] BETWEEN -180 AND 180) AS invalid_coordinates
FROM bay_snapshots
UNION ALL
SELECT 'air_readings', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sheet_row) FROM air_readings)),
       count(*) - (SELECT count(*) FROM complete),
       count(*) FILTER (WHERE NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180)
FROM air_readings
UNION ALL
SELECT 'transit_stops', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transit_stops)),
       count(*) FILTER (WHERE stop_name IS NULL),
       count(*) FILTER (WHERE NOT stop_lat BETWEEN -90 AND 90 OR NOT stop_lon BETWEEN -180 AND 180)
FROM transit_stops
UNION ALL
SELECT 'stop_times', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times)),
       count(*) FILTER (WHERE departure_time IS NULL OR NOT regexp_full_match(replace(departure_time, ':', ''), '[0-9]{1,18}')), NULL
FROM stop_times"""

# --- census -----------------------------------------------------------------------------

_CENSUS = r"""
chosen AS (SELECT max(TRY_CAST(period AS INTEGER)) AS ano FROM census_values WHERE TRY_CAST(period AS INTEGER) <= 2024),
latest AS (
  SELECT c.ano, v.geocod, v.geodsg, v.dim_3, v.dim_3_t, v.dim_4, v.dim_4_t, v.ind_string, v.valor
  FROM census_values v JOIN chosen c ON TRY_CAST(v.period AS INTEGER) = c.ano
),
detail AS (
  SELECT * FROM latest WHERE NOT coalesce(dim_3_t = 'HM', false) AND NOT coalesce(dim_4 = 'T', false)
),
munis AS (SELECT DISTINCT geocod, geodsg FROM detail WHERE length(geocod) = 4),
population AS (
  SELECT p.geodsg AS freguesia, p.dim_3_t AS genero, p.dim_4_t AS faixa_etaria,
         CASE WHEN regexp_full_match(p.valor, '[0-9]{1,18}') THEN CAST(p.valor AS BIGINT) END AS count,
         m.geodsg AS concelho, p.ano
  FROM detail p JOIN munis m ON substr(p.geocod, 1, 4) = m.geocod
  WHERE length(p.geocod) = 6 AND starts_with(p.geocod, '13')
)"""

CENSUS_LATEST_PERIOD = "WITH " + _CENSUS + "\nSELECT * FROM latest"

CENSUS_DETAIL_RECORDS = """
SELECT * FROM census_values WHERE NOT coalesce(dim_3_t = 'HM', false) AND NOT coalesce(dim_4 = 'T', false)"""

CENSUS_AREA_LEVELS = "WITH " + _CENSUS + """
SELECT p.geocod AS freguesia_code, p.geodsg AS freguesia, m.geocod AS concelho_code, m.geodsg AS concelho,
       substr(p.geocod, 1, 2) AS district_code
FROM (SELECT DISTINCT geocod, geodsg FROM detail WHERE length(geocod) = 6) p
JOIN munis m ON substr(p.geocod, 1, 4) = m.geocod"""

CENSUS_MUNICIPALITIES = "WITH " + _CENSUS + "\nSELECT * FROM munis"

CENSUS_POPULATION = "WITH " + _CENSUS + "\nSELECT * FROM population"

# --- warehouse ------------------------------------------------------------------------------

_WAREHOUSE = _PROCESSED + r""",
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY latitude, longitude) AS INTEGER) AS locationid,
         latitude, longitude, concelho, freguesia
  FROM (SELECT latitude, longitude, min(concelho) AS concelho, min(freguesia) AS freguesia
        FROM processed GROUP BY latitude, longitude)
),
first_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY street_address, latitude, longitude, file_pos) AS rn
    FROM processed_fp
  ) WHERE rn = 1
),
facts AS (
  SELECT CAST(row_number() OVER (ORDER BY f.id, f.street_address, f.latitude, f.longitude, f.date, f.file_pos) AS INTEGER) AS id,
         CAST(f.date AS DATE) AS date, f.latitude, f.longitude,
         f.occupied_spot_number_mean AS meanoccupation, f.occupied_perc_mean AS percentoccupation,
         f.occupied_spot_number_min AS minoccupation, f.occupied_spot_number_max AS maxoccupation,
         f.total_spot_number AS totalspotnumber, l.locationid, f.id AS entity_id, f.date AS observed_at
  FROM first_facts f LEFT JOIN dim_location l ON f.latitude = l.latitude AND f.longitude = l.longitude
),
dim_date AS (
  SELECT CAST(d AS DATE) AS date, year(d) AS year, month(d) AS month, day(d) AS day, dayofweek(d) AS dayofweek
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
),
star AS (
  SELECT f.id AS FactID, f.date AS FactDate, d.year AS DimDateYear, d.month AS DimDateMonth, d.day AS DimDateDay,
         d.dayofweek AS DimDateDayOfWeek, l.locationid AS DimLocationID, l.latitude AS FactLatitude,
         l.longitude AS FactLongitude, l.concelho AS DimLocationConcelho, l.freguesia AS DimLocationFreguesia,
         f.meanoccupation AS FactMeanOccupation, f.percentoccupation AS FactPercentOccupation,
         f.minoccupation AS FactMinOccupation, f.maxoccupation AS FactMaxOccupation,
         f.totalspotnumber AS FactTotalSpotNumber
  FROM facts f JOIN dim_date d ON f.date = d.date JOIN dim_location l ON f.locationid = l.locationid
),
by_area AS (
  SELECT DimLocationConcelho AS concelho, DimLocationFreguesia AS freguesia,
         avg(FactPercentOccupation) AS avg_occupation, count(*) AS num_observations
  FROM star WHERE DimDateYear = 2024 GROUP BY ALL
)"""

LOCATION_DIMENSION = "WITH " + _WAREHOUSE + "\nSELECT * FROM dim_location"

OCCUPANCY_FACTS = "WITH " + _WAREHOUSE + "\nSELECT * FROM facts"

LOAD_CONSTRAINT_VIOLATIONS = "WITH " + _WAREHOUSE + """
SELECT 'empty_input' AS kind, NULL::VARCHAR AS entity_id, NULL::TIMESTAMP AS observed_at
FROM (SELECT count(*) AS n FROM facts) WHERE n = 0
UNION ALL
SELECT 'date_out_of_range', entity_id, observed_at FROM facts WHERE date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
UNION ALL
SELECT 'unknown_location', entity_id, observed_at FROM facts
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid FROM dim_location)
UNION ALL
SELECT 'duplicate_key', entity_id, observed_at FROM facts GROUP BY entity_id, observed_at HAVING count(*) > 1"""

LOAD_WAREHOUSE = "WITH " + _WAREHOUSE + """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'fact_occupancy', count(*) FROM facts"""

STAR_JOIN = "WITH " + _WAREHOUSE + "\nSELECT * FROM star"

STAR_FIRST_ROWS = "WITH " + _WAREHOUSE + "\nSELECT * FROM star ORDER BY FactDate, DimLocationID, FactID LIMIT 10"

OCCUPANCY_BY_AREA = "WITH " + _WAREHOUSE + "\nSELECT * FROM by_area"

PARISHES_BY_OCCUPANCY = "WITH " + _WAREHOUSE + """
SELECT CAST(row_number() OVER (ORDER BY avg_occupation DESC NULLS FIRST, concelho ASC NULLS LAST, freguesia ASC NULLS LAST) AS INTEGER) AS position,
       concelho, freguesia, avg_occupation, num_observations
FROM by_area"""

# --- combined reports -------------------------------------------------------------------------

POPULATION_DIMENSION = "WITH " + _WAREHOUSE + "," + _CENSUS + """
SELECT p.freguesia, l.locationid, p.genero, p.faixa_etaria, p.count
FROM dim_location l JOIN population p ON l.concelho = p.concelho AND l.freguesia = p.freguesia"""

PARKING_POPULATION_JOIN = "WITH " + _PROCESSED + "," + _CENSUS + """
SELECT r.id, r.date, r.latitude, r.longitude, r.concelho, r.freguesia, r.occupied_perc_mean, r.total_spot_number,
       p.genero, p.faixa_etaria, p.count
FROM processed r JOIN population p ON r.concelho = p.concelho AND r.freguesia = p.freguesia"""

PARISH_MOBILITY_OVERVIEW = "WITH " + _PROCESSED + "," + _CENSUS + "," + _TRANSIT.replace("lookup AS", "lookup_t AS").replace("JOIN lookup l", "JOIN lookup_t l") + """,
pk AS (SELECT concelho, freguesia, avg(occupied_perc_mean) AS avg_occupation, count(*) AS parking_observations
       FROM processed WHERE concelho IS NOT NULL AND freguesia IS NOT NULL GROUP BY ALL),
tr AS (SELECT concelho, freguesia, sum(count) AS departures
       FROM frequency WHERE concelho IS NOT NULL AND freguesia IS NOT NULL GROUP BY ALL),
pp AS (SELECT concelho, freguesia, sum(count) AS population
       FROM population WHERE concelho IS NOT NULL AND freguesia IS NOT NULL GROUP BY ALL),
keys AS (SELECT concelho, freguesia FROM pk UNION SELECT concelho, freguesia FROM tr UNION SELECT concelho, freguesia FROM pp)
SELECT k.concelho, k.freguesia, pk.avg_occupation, pk.parking_observations, tr.departures, pp.population
FROM keys k
LEFT JOIN pk ON k.concelho = pk.concelho AND k.freguesia = pk.freguesia
LEFT JOIN tr ON k.concelho = tr.concelho AND k.freguesia = tr.freguesia
LEFT JOIN pp ON k.concelho = pp.concelho AND k.freguesia = pp.freguesia"""

REFERENCE_SQL: dict[str, str] = {
    "snapshot_readings": SNAPSHOT_READINGS,
    "snapshot_quarantine": SNAPSHOT_QUARANTINE,
    "snapshot_file_status": SNAPSHOT_FILE_STATUS,
    "two_wheel_entities": TWO_WHEEL_ENTITIES,
    "occupancy_percent": OCCUPANCY_PERCENT,
    "deduplicated_readings": DEDUPLICATED_READINGS,
    "nearest_free_bay": NEAREST_FREE_BAY,
    "rolling_occupancy": ROLLING_OCCUPANCY,
    "location_capacity": LOCATION_CAPACITY,
    "nearest_address_postcode": NEAREST_ADDRESS_POSTCODE,
    "point_areas": POINT_AREAS,
    "postcode_number": POSTCODE_NUMBER,
    "postcode_area_lookup": POSTCODE_AREA_LOOKUP,
    "postcode_range_areas": POSTCODE_RANGE_AREAS,
    "area_overrides_applied": AREA_OVERRIDES_APPLIED,
    "unresolved_locations": UNRESOLVED_LOCATIONS,
    "snapshot_summary": SNAPSHOT_SUMMARY,
    "spot_mean_median": SPOT_MEAN_MEDIAN,
    "column_profile": COLUMN_PROFILE,
    "parking_occupancy": PARKING_OCCUPANCY,
    "daily_location_occupancy": DAILY_LOCATION_OCCUPANCY,
    "parish_hourly_occupancy": PARISH_HOURLY_OCCUPANCY,
    "geocoder_address_fields": GEOCODER_ADDRESS_FIELDS,
    "geocoder_component_areas": GEOCODER_COMPONENT_AREAS,
    "geocode_with_fallback": GEOCODE_WITH_FALLBACK,
    "provider_counts": PROVIDER_COUNTS,
    "address_geocode_retry": ADDRESS_GEOCODE_RETRY,
    "source_quality_report": SOURCE_QUALITY_REPORT,
    "census_population": CENSUS_POPULATION,
    "population_dimension": POPULATION_DIMENSION,
    "parking_population_join": PARKING_POPULATION_JOIN,
    "parish_mobility_overview": PARISH_MOBILITY_OVERVIEW,
}
