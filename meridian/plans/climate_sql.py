"""Check SQL (DuckDB dialect) stating what each temperature query returns, over tables named as inputs.

Tests run these statements next to the Spark queries and compare the rows.
"""

_CLEAN_CITY = r"""
city_src AS (
  SELECT dt, City, Country,
         regexp_replace(AverageTemperature, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t
  FROM city_readings),
clean AS (
  SELECT dt, TRY_CAST(t AS FLOAT) AS AverageTemperature, City, Country
  FROM city_src
  WHERE dt IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL
    AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(t AS FLOAT)))
"""

_CLEAN_GLOBAL = r"""
global_src AS (
  SELECT dt, regexp_replace(LandAverageTemperature, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t
  FROM global_readings),
clean_global AS (
  SELECT dt, TRY_CAST(t AS FLOAT) AS LandAverageTemperature
  FROM global_src
  WHERE dt IS NOT NULL
    AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(t AS FLOAT)))
"""

CLEAN_CITY_READINGS = f"WITH {_CLEAN_CITY} SELECT dt, AverageTemperature, City, Country FROM clean"

CLEAN_GLOBAL_READINGS = f"WITH {_CLEAN_GLOBAL} SELECT dt, LandAverageTemperature FROM clean_global"

CITY_MEAN_TEMPERATURE = f"""WITH {_CLEAN_CITY}
SELECT Country, City, avg(CAST(AverageTemperature AS DOUBLE)) AS mean, count(*) AS n
FROM clean GROUP BY Country, City"""

COUNTRY_MONTHLY_MAX = f"""WITH {_CLEAN_CITY}
SELECT Country, dt, max(AverageTemperature) AS max_temperature FROM clean GROUP BY Country, dt"""

READINGS_ABOVE_CITY_MEAN = f"""WITH {_CLEAN_CITY},
m AS (SELECT Country, City, avg(CAST(AverageTemperature AS DOUBLE)) AS city_mean FROM clean GROUP BY Country, City)
SELECT c.dt, c.City, c.Country, c.AverageTemperature, m.city_mean,
       CAST(c.AverageTemperature AS DOUBLE) > m.city_mean AS above
FROM clean c JOIN m ON c.Country = m.Country AND c.City = m.City"""

CITY_ABOVE_MEAN_COUNTS_BUSIEST_COUNTRY = f"""WITH {_CLEAN_CITY},
busiest AS (SELECT Country FROM clean GROUP BY Country ORDER BY count(*) DESC, Country LIMIT 1),
c AS (SELECT * FROM clean WHERE Country = (SELECT Country FROM busiest)),
m AS (SELECT City, avg(CAST(AverageTemperature AS DOUBLE)) AS mean FROM c GROUP BY City)
SELECT c.City, count(*) AS n
FROM c JOIN m ON c.City = m.City
WHERE CAST(c.AverageTemperature AS DOUBLE) > m.mean
GROUP BY c.City"""

CITY_ABOVE_MEAN_COUNTS_ALL_COUNTRIES = f"""WITH {_CLEAN_CITY},
m AS (SELECT Country, City, avg(CAST(AverageTemperature AS DOUBLE)) AS mean FROM clean GROUP BY Country, City)
SELECT c.Country, c.City, count(*) AS n
FROM clean c JOIN m ON c.Country = m.Country AND c.City = m.City
WHERE CAST(c.AverageTemperature AS DOUBLE) > m.mean
GROUP BY c.Country, c.City"""

COUNTRY_MAX_VS_GLOBAL = f"""WITH {_CLEAN_CITY}, {_CLEAN_GLOBAL},
mx AS (SELECT Country, dt, max(AverageTemperature) AS max_temperature FROM clean GROUP BY Country, dt)
SELECT mx.Country, mx.dt, mx.max_temperature, g.LandAverageTemperature AS global_temperature,
       mx.max_temperature > g.LandAverageTemperature AS above
FROM mx JOIN clean_global g ON mx.dt = g.dt"""

COUNTRY_ABOVE_GLOBAL_COUNTS = f"""WITH {_CLEAN_CITY}, {_CLEAN_GLOBAL},
mx AS (SELECT Country, dt, max(AverageTemperature) AS max_temperature FROM clean GROUP BY Country, dt)
SELECT mx.Country, count(*) AS n
FROM mx JOIN clean_global g ON mx.dt = g.dt
WHERE mx.max_temperature > g.LandAverageTemperature
GROUP BY mx.Country"""

COUNTRY_WARMING_TREND = f"""WITH {_CLEAN_CITY},
dated AS (SELECT Country, City, year(d) AS y, month(d) AS m, CAST(AverageTemperature AS DOUBLE) AS v
          FROM (SELECT *, TRY_CAST(dt AS DATE) AS d FROM clean WHERE regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
          WHERE d IS NOT NULL),
centred AS (SELECT *, v - avg(v) OVER g AS dv, y - avg(y) OVER g AS dy FROM dated WINDOW g AS (PARTITION BY Country, City, m))
SELECT Country, CASE WHEN sum(dy * dy) > 0 THEN 10 * sum(dv * dy) / sum(dy * dy) END AS trend, count(*) AS n_readings,
       count(DISTINCT City) AS n_cities, min(y) AS first_year, max(y) AS last_year
FROM centred GROUP BY Country"""
