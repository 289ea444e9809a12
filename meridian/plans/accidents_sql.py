"""Check SQL (DuckDB dialect) stating what each accident query returns, over ``accidents`` and ``places``.

DuckDB's ``isnan`` can be folded to false from Parquet column statistics, so NaN is recognised by its text form.
The nearest place is found here by comparing every located point with every place, which checks the grid join
of the Spark jobs independently.
"""

_DECODED = r"""
decoded AS (
  SELECT ID,
    CASE WHEN CAST(Severity AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Severity END AS Severity,
    CASE WHEN regexp_full_match(Start_Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?')
              AND substr(Start_Time, 12, 2) <= '23' AND substr(Start_Time, 15, 2) <= '59'
              AND substr(Start_Time, 18, 2) <= '59'
         THEN TRY_CAST(substr(Start_Time, 1, 26) AS TIMESTAMP) END AS Start_Time,
    CASE WHEN CAST(Start_Lat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Start_Lat END AS Start_Lat,
    CASE WHEN CAST(Start_Lng AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Start_Lng END AS Start_Lng,
    CASE WHEN Description = 'NaN' THEN NULL ELSE Description END AS Description,
    CASE WHEN CAST(Visibility_mi AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Visibility_mi END AS Visibility_mi,
    CASE WHEN CAST(Precipitation_in AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Precipitation_in END AS Precipitation_in,
    CASE WHEN Weather_Condition = 'NaN' THEN NULL ELSE Weather_Condition END AS Weather_Condition,
    CASE WHEN Sunrise_Sunset = 'NaN' THEN NULL ELSE Sunrise_Sunset END AS Sunrise_Sunset
  FROM accidents),
complete AS (
  SELECT * FROM decoded
  WHERE Severity IS NOT NULL AND Sunrise_Sunset IS NOT NULL AND Visibility_mi IS NOT NULL
    AND Precipitation_in IS NOT NULL AND Weather_Condition IS NOT NULL AND Description IS NOT NULL),
hazardous AS (
  SELECT * FROM complete
  WHERE Severity >= 2 AND Sunrise_Sunset = 'Night' AND Visibility_mi <= 10 AND Precipitation_in >= 0.2
    AND lower(regexp_replace(Weather_Condition, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))
        IN ('heavy snow', 'thunderstorm', 'heavy rain', 'heavy rain showers', 'blowing dust')
    AND (contains(lower(Description), 'lane blocked') OR contains(lower(Description), 'shoulder blocked')
         OR contains(lower(Description), 'overturned vehicle')))
"""

_NEAREST = """
pts AS (SELECT DISTINCT Start_Lat AS lat, Start_Lng AS lng FROM {source}
        WHERE Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL),
cand AS (
  SELECT pts.lat, pts.lng, p.state, p.city,
         sqrt((pts.lat - p.lat) * (pts.lat - p.lat) + (pts.lng - p.lng) * (pts.lng - p.lng)) AS distance
  FROM pts CROSS JOIN places p),
nearest AS (
  SELECT lat, lng, state, city, distance FROM cand
  QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY distance, state, city) = 1),
located AS (
  SELECT s.*, n.state, n.city, n.distance
  FROM {source} s JOIN nearest n ON s.Start_Lat = n.lat AND s.Start_Lng = n.lng)
"""

_CENTRE = """
centre AS (SELECT lat AS c_lat, lng AS c_lng, 1.0 AS d FROM places ORDER BY place_id LIMIT 1),
near_point AS (
  SELECT decoded.*, sqrt((Start_Lat - c_lat) * (Start_Lat - c_lat) + (Start_Lng - c_lng) * (Start_Lng - c_lng))
         AS distance
  FROM decoded, centre
  WHERE Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL
    AND sqrt((Start_Lat - c_lat) * (Start_Lat - c_lat) + (Start_Lng - c_lng) * (Start_Lng - c_lng)) <= d)
"""

_COUNTS = """
per_city AS (SELECT state, city, count(*) AS n FROM located GROUP BY state, city),
counts AS (
  SELECT state, city, n, false AS is_total FROM per_city
  UNION ALL SELECT state, NULL, sum(n), true FROM per_city GROUP BY state)
"""

DECODE_ACCIDENTS = f"""WITH {_DECODED}
SELECT ID, Severity, Start_Time, Start_Lat, Start_Lng, Description, Visibility_mi, Precipitation_in,
       Weather_Condition, Sunrise_Sunset FROM decoded"""

COMPLETE_ACCIDENTS = f"""WITH {_DECODED}
SELECT ID, Severity, Start_Time, Start_Lat, Start_Lng, Description, Visibility_mi, Precipitation_in,
       Weather_Condition, Sunrise_Sunset FROM complete"""

HAZARDOUS_ACCIDENTS = f"""WITH {_DECODED}
SELECT ID, Start_Time, Severity, Weather_Condition, Description FROM hazardous"""

HAZARD_ACCIDENTS_PER_HOUR = f"""WITH {_DECODED}
SELECT CAST(hour(Start_Time) AS INTEGER) AS hour, count(*) AS n FROM hazardous
WHERE Start_Time IS NOT NULL GROUP BY 1"""

ACCIDENTS_WITHIN_RADIUS_OF_FIRST_PLACE = f"""WITH {_DECODED}, {_CENTRE}
SELECT ID, Start_Lat, Start_Lng, distance FROM near_point"""

NEAREST_PLACE_FOR_ACCIDENTS = f"""WITH {_DECODED}, {_NEAREST.format(source="decoded")}
SELECT ID, state, city, distance FROM located"""

ACCIDENTS_PER_STATE_CITY = f"""WITH {_DECODED}, {_NEAREST.format(source="decoded")}, {_COUNTS}
SELECT state, city, n, is_total FROM counts"""

ACCIDENTS_NEAR_FIRST_PLACE_BY_CITY_STATE = f"""WITH {_DECODED}, {_CENTRE}, {_NEAREST.format(source="near_point")},
{_COUNTS}
SELECT state, city, n, is_total FROM counts"""

STATE_CITY_REPORT_LINES = f"""WITH {_DECODED}, {_NEAREST.format(source="decoded")}, {_COUNTS},
cities AS (SELECT * FROM counts WHERE NOT is_total),
totals AS (SELECT * FROM counts WHERE is_total)
SELECT state, 1 AS line_no, state AS line FROM totals
UNION ALL
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY city) + 1 AS INTEGER), city || ' ' || n FROM cities
UNION ALL
SELECT t.state, CAST((SELECT count(*) FROM cities c WHERE c.state = t.state) + 2 AS INTEGER), t.state || ' ' || t.n
FROM totals t"""

HAZARD_ACCIDENTS_PER_STATE_HOUR = f"""WITH {_DECODED},
timed AS (SELECT * FROM hazardous WHERE Start_Time IS NOT NULL),
{_NEAREST.format(source="timed")}
SELECT state, CAST(hour(Start_Time) AS INTEGER) AS hour, count(*) AS n FROM located GROUP BY 1, 2"""

HAZARD_ACCIDENTS_PER_CITY = f"""WITH {_DECODED}, {_NEAREST.format(source="hazardous")}
SELECT state, city, count(*) AS n FROM located GROUP BY 1, 2"""
