"""Reference SQL for the warehouse queries, in the DuckDB dialect.

Each constant is a complete query over views named like the source tables
(``review_lines``).  The tests run it in DuckDB and compare with the Spark
result.  Case- and accent-insensitive equality is written as
``strip_accents(lower(x))``, which agrees with Spark's ``UNICODE_CI_AI`` for
the accented Latin letters the feeds contain.
"""

WAREHOUSE_CTES = r"""
WITH lines AS (
  SELECT DISTINCT * FROM review_lines
),
staging AS (
  SELECT file_id, line_no,
         coalesce(country, '') AS country, coalesce(description, '') AS description,
         coalesce(designation, '') AS designation, coalesce(points, '') AS points,
         coalesce(price, '') AS price, coalesce(province, '') AS province,
         coalesce(region_1, '') AS region_1, coalesce(taster_name, '') AS taster_name,
         coalesce(taster_twitter_handle, '') AS taster_twitter_handle,
         coalesce(title, '') AS title, coalesce(variety, '') AS variety,
         coalesce(winery, '') AS winery
  FROM lines
  WHERE regexp_full_match(id, '[0-9]+')
),
sp AS (
  SELECT *, trim(upper(country)) AS country_s, trim(province) AS province_s,
         trim(region_1) AS region_s, trim(variety) AS variety_s, trim(taster_name) AS taster_s,
         trim(taster_twitter_handle) AS handle_s, trim(winery) AS winery_s
  FROM staging
),
c_keep AS (
  SELECT s, min(s) OVER (PARTITION BY strip_accents(lower(s))) AS kept
  FROM (SELECT DISTINCT country_s AS s FROM sp WHERE country_s <> '')
),
countries AS (
  SELECT row_number() OVER (ORDER BY name) AS country_id, name
  FROM (SELECT DISTINCT kept AS name FROM c_keep)
),
country_lookup AS (
  SELECT s AS country_s, country_id FROM c_keep JOIN countries ON kept = name
),
p_keep AS (
  SELECT s, country_id, min(s) OVER (PARTITION BY strip_accents(lower(s)), country_id) AS kept
  FROM (SELECT DISTINCT sp.province_s AS s, cl.country_id
        FROM sp JOIN country_lookup cl USING (country_s) WHERE sp.province_s <> '')
),
provinces AS (
  SELECT row_number() OVER (ORDER BY name, country_id) AS province_id, name, country_id
  FROM (SELECT DISTINCT kept AS name, country_id FROM p_keep)
),
province_lookup AS (
  SELECT p_keep.s AS province_s, p_keep.country_id, provinces.province_id
  FROM p_keep JOIN provinces ON p_keep.kept = provinces.name AND p_keep.country_id = provinces.country_id
),
r_keep AS (
  SELECT s, province_id, min(s) OVER (PARTITION BY strip_accents(lower(s)), province_id) AS kept
  FROM (SELECT DISTINCT sp.region_s AS s, pl.province_id
        FROM sp JOIN country_lookup cl USING (country_s)
        JOIN province_lookup pl ON pl.province_s = sp.province_s AND pl.country_id = cl.country_id
        WHERE sp.region_s <> '')
),
regions AS (
  SELECT row_number() OVER (ORDER BY name, province_id) AS region_id, name, province_id
  FROM (SELECT DISTINCT kept AS name, province_id FROM r_keep)
),
region_lookup AS (
  SELECT r_keep.s AS region_s, r_keep.province_id, regions.region_id
  FROM r_keep JOIN regions ON r_keep.kept = regions.name AND r_keep.province_id = regions.province_id
),
v_keep AS (
  SELECT s, min(s) OVER (PARTITION BY strip_accents(lower(s))) AS kept
  FROM (SELECT DISTINCT variety_s AS s FROM sp WHERE variety_s <> '')
),
varieties AS (
  SELECT row_number() OVER (ORDER BY name) AS variety_id, name
  FROM (SELECT DISTINCT kept AS name FROM v_keep)
),
variety_lookup AS (
  SELECT s AS variety_s, variety_id FROM v_keep JOIN varieties ON kept = name
),
w_keep AS (
  SELECT s, min(s) OVER (PARTITION BY strip_accents(lower(s))) AS kept
  FROM (SELECT DISTINCT winery_s AS s FROM sp WHERE winery_s <> '')
),
wineries AS (
  SELECT row_number() OVER (ORDER BY name) AS winery_id, name
  FROM (SELECT DISTINCT kept AS name FROM w_keep)
),
winery_lookup AS (
  SELECT s AS winery_s, winery_id FROM w_keep JOIN wineries ON kept = name
),
t_pairs AS (
  SELECT DISTINCT taster_s, handle_s FROM sp WHERE taster_s <> ''
),
t_keep AS (
  SELECT DISTINCT min(taster_s) OVER (PARTITION BY strip_accents(lower(taster_s))) AS name,
         min(handle_s) OVER (PARTITION BY strip_accents(lower(handle_s))) AS twitter_handle
  FROM t_pairs
),
tasters AS (
  SELECT row_number() OVER (ORDER BY name, twitter_handle) AS taster_id, name, twitter_handle FROM t_keep
),
taster_lookup AS (
  SELECT DISTINCT t_pairs.taster_s, tasters.taster_id
  FROM t_pairs JOIN tasters ON strip_accents(lower(t_pairs.taster_s)) = strip_accents(lower(tasters.name))
),
fact AS (
  SELECT sp.file_id, sp.line_no, sp.title, sp.description,
         CASE WHEN regexp_full_match(sp.points, '[0-9]+') THEN TRY_CAST(sp.points AS INTEGER) END AS points,
         CASE WHEN regexp_full_match(sp.price, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sp.price AS DECIMAL(10,2)) END AS price,
         sp.designation, rl.region_id, vl.variety_id, tl.taster_id, wl.winery_id
  FROM sp
  LEFT JOIN country_lookup cl ON cl.country_s = sp.country_s
  LEFT JOIN province_lookup pl ON pl.province_s = sp.province_s AND pl.country_id = cl.country_id
  LEFT JOIN region_lookup rl ON rl.region_s = sp.region_s AND rl.province_id = pl.province_id
  LEFT JOIN variety_lookup vl ON vl.variety_s = sp.variety_s
  LEFT JOIN taster_lookup tl ON tl.taster_s = sp.taster_s
  LEFT JOIN winery_lookup wl ON wl.winery_s = sp.winery_s
),
geo AS (
  SELECT r.region_id, r.name AS region, p.name AS province, c.name AS country
  FROM regions r JOIN provinces p USING (province_id) JOIN countries c USING (country_id)
)
"""

BUILD_COUNTRIES_SQL = WAREHOUSE_CTES + "SELECT country_id, name FROM countries"
BUILD_PROVINCES_SQL = WAREHOUSE_CTES + "SELECT province_id, name, country_id FROM provinces"
BUILD_REGIONS_SQL = WAREHOUSE_CTES + "SELECT region_id, name, province_id FROM regions"
BUILD_VARIETIES_SQL = WAREHOUSE_CTES + "SELECT variety_id, name FROM varieties"
BUILD_TASTERS_SQL = WAREHOUSE_CTES + "SELECT taster_id, name, twitter_handle FROM tasters"
BUILD_WINERIES_SQL = WAREHOUSE_CTES + "SELECT winery_id, name FROM wineries"

# Fact rows without review_id (whose assignment is open), matched by content.
FACT_ROWS_SQL = WAREHOUSE_CTES + """
SELECT title, description, points, price, designation, region_id, variety_id, taster_id, winery_id FROM fact
"""

TOP_COUNTRIES_SQL = WAREHOUSE_CTES + """
SELECT country, count(*) AS review_count
FROM fact JOIN geo USING (region_id)
GROUP BY country ORDER BY review_count DESC, country LIMIT 10
"""

TOP_VARIETIES_IN_REGION_SQL = WAREHOUSE_CTES + """
SELECT v.name AS variety, count(*) AS review_count
FROM fact f JOIN regions r USING (region_id) JOIN varieties v USING (variety_id)
WHERE strip_accents(lower(r.name)) = strip_accents(lower('Napa Valley'))
GROUP BY v.name ORDER BY review_count DESC, variety LIMIT 5
"""

AVG_PRICE_BY_POINTS_SQL = WAREHOUSE_CTES + """
SELECT points,
       format('{:,.2f}', round(round(avg(price)::DECIMAL(18,6), 6), 2)) AS avg_price
FROM fact JOIN geo USING (region_id)
WHERE strip_accents(lower(country)) = strip_accents(lower('US')) AND price IS NOT NULL
GROUP BY points ORDER BY points NULLS FIRST
"""

PRICIEST_TASTERS_SQL = WAREHOUSE_CTES + """
SELECT t.name AS taster,
       format('{:,.2f}', round(round(sum(price)::DECIMAL(38,6) / count(*), 6), 2)) AS avg_price,
       count(*) AS review_count
FROM fact f JOIN tasters t USING (taster_id)
WHERE price IS NOT NULL
GROUP BY t.name ORDER BY sum(price)::DECIMAL(38,6) / count(*) DESC, taster LIMIT 5
"""

TOP_VARIETIES_IN_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT v.name AS variety, count(*) AS review_count
FROM fact f JOIN geo USING (region_id) JOIN varieties v USING (variety_id)
WHERE strip_accents(lower(country)) = strip_accents(lower('ARGENTINA'))
GROUP BY v.name ORDER BY review_count DESC, variety LIMIT 5
"""

WINERIES_BY_VARIETY_RANGE_SQL = WAREHOUSE_CTES + """
SELECT w.name AS winery, count(DISTINCT v.name) AS variety_count
FROM fact f JOIN geo USING (region_id) JOIN varieties v USING (variety_id) JOIN wineries w USING (winery_id)
WHERE strip_accents(lower(country)) = strip_accents(lower('ARGENTINA'))
  AND contains(strip_accents(lower(v.name)), strip_accents(lower('Malbec')))
GROUP BY w.name ORDER BY variety_count DESC, winery LIMIT 5
"""

BEST_WINE_PER_WINERY_SQL = WAREHOUSE_CTES + """
, candidates AS (
  SELECT w.name AS winery, f.title, f.points, f.price
  FROM fact f JOIN geo USING (region_id) JOIN varieties v USING (variety_id) JOIN wineries w USING (winery_id)
  WHERE strip_accents(lower(country)) = strip_accents(lower('ARGENTINA'))
    AND contains(strip_accents(lower(v.name)), strip_accents(lower('Malbec')))
    AND f.points IS NOT NULL AND f.price IS NOT NULL
)
SELECT winery, title, points, format('{:,.2f}', price) AS price
FROM (SELECT *, rank() OVER (PARTITION BY winery ORDER BY points DESC) AS rk FROM candidates)
WHERE rk = 1
"""

PROVINCE_VARIETY_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT country, province, v.name AS variety, count(*) AS review_count
FROM fact f JOIN geo USING (region_id) JOIN varieties v USING (variety_id)
GROUP BY country, province, v.name
"""

WINERY_SCORECARD_SQL = WAREHOUSE_CTES + """
SELECT w.name AS winery, count(*) AS review_count, avg(points)::DOUBLE AS mean_points,
       max(points) AS max_points, count(price) AS priced_count,
       round(sum(price)::DECIMAL(38,6) / count(price), 6) AS avg_price
FROM fact f JOIN wineries w USING (winery_id)
GROUP BY w.name
"""

REGIONLESS_REVIEWS_SQL = WAREHOUSE_CTES + """
, per_line AS (
  SELECT DISTINCT file_id, line_no, country_s FROM sp
), resolved AS (
  SELECT DISTINCT f.file_id, f.line_no FROM fact f WHERE f.region_id IS NULL
)
SELECT c.name AS country, count(*) AS line_count,
       count(*) FILTER (WHERE r.file_id IS NOT NULL) AS regionless_lines
FROM per_line l JOIN country_lookup cl USING (country_s) JOIN countries c USING (country_id)
LEFT JOIN resolved r ON r.file_id = l.file_id AND r.line_no = l.line_no
GROUP BY c.name
"""

TASTER_FANOUT_SQL = WAREHOUSE_CTES + """
, groups AS (
  SELECT strip_accents(lower(name)) AS g, min(name) AS taster, count(*) AS handle_count
  FROM tasters GROUP BY 1 HAVING count(*) >= 2
), staged AS (
  SELECT strip_accents(lower(taster_s)) AS g, count(*) AS staging_lines FROM sp GROUP BY 1
), facts AS (
  SELECT strip_accents(lower(t.name)) AS g, count(*) AS fact_rows FROM fact f JOIN tasters t USING (taster_id) GROUP BY 1
)
SELECT taster, handle_count, coalesce(staging_lines, 0) AS staging_lines, coalesce(fact_rows, 0) AS fact_rows
FROM groups LEFT JOIN staged USING (g) LEFT JOIN facts USING (g)
"""

REVIEW_FLAT_VIEW_SQL = WAREHOUSE_CTES + """
SELECT f.title, f.points, f.price, f.designation, g.region, g.province, g.country,
       v.name AS variety, t.name AS taster, t.twitter_handle AS taster_handle, w.name AS winery
FROM fact f LEFT JOIN geo g USING (region_id) LEFT JOIN varieties v USING (variety_id)
LEFT JOIN tasters t USING (taster_id) LEFT JOIN wineries w USING (winery_id)
"""

WAREHOUSE_ROW_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'countries' AS table_name, count(*) AS row_count FROM countries
UNION ALL SELECT 'provinces', count(*) FROM provinces
UNION ALL SELECT 'regions', count(*) FROM regions
UNION ALL SELECT 'varieties', count(*) FROM varieties
UNION ALL SELECT 'tasters', count(*) FROM tasters
UNION ALL SELECT 'wineries', count(*) FROM wineries
UNION ALL SELECT 'reviews', count(*) FROM fact
"""

AUDIT_CONSTRAINTS_SQL = WAREHOUSE_CTES + """
SELECT 'countries' AS table_name, 'country_id' AS column_name, 'primary_key' AS rule,
       count(*) - count(DISTINCT country_id) AS violations FROM countries
UNION ALL SELECT 'provinces', 'province_id', 'primary_key', count(*) - count(DISTINCT province_id) FROM provinces
UNION ALL SELECT 'regions', 'region_id', 'primary_key', count(*) - count(DISTINCT region_id) FROM regions
UNION ALL SELECT 'varieties', 'variety_id', 'primary_key', count(*) - count(DISTINCT variety_id) FROM varieties
UNION ALL SELECT 'tasters', 'taster_id', 'primary_key', count(*) - count(DISTINCT taster_id) FROM tasters
UNION ALL SELECT 'wineries', 'winery_id', 'primary_key', count(*) - count(DISTINCT winery_id) FROM wineries
UNION ALL SELECT 'reviews', 'review_id', 'primary_key', 0
UNION ALL SELECT 'countries', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM countries
UNION ALL SELECT 'countries', 'name', 'unique', count(name) - count(DISTINCT strip_accents(lower(name))) FROM countries
UNION ALL SELECT 'varieties', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM varieties
UNION ALL SELECT 'varieties', 'name', 'unique', count(name) - count(DISTINCT strip_accents(lower(name))) FROM varieties
UNION ALL SELECT 'provinces', 'country_id', 'foreign_key',
       count(*) FILTER (WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries)) FROM provinces
UNION ALL SELECT 'regions', 'province_id', 'foreign_key',
       count(*) FILTER (WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT province_id FROM provinces)) FROM regions
UNION ALL SELECT 'reviews', 'region_id', 'foreign_key',
       count(*) FILTER (WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions)) FROM fact
UNION ALL SELECT 'reviews', 'variety_id', 'foreign_key',
       count(*) FILTER (WHERE variety_id IS NOT NULL AND variety_id NOT IN (SELECT variety_id FROM varieties)) FROM fact
UNION ALL SELECT 'reviews', 'taster_id', 'foreign_key',
       count(*) FILTER (WHERE taster_id IS NOT NULL AND taster_id NOT IN (SELECT taster_id FROM tasters)) FROM fact
UNION ALL SELECT 'reviews', 'winery_id', 'foreign_key',
       count(*) FILTER (WHERE winery_id IS NOT NULL AND winery_id NOT IN (SELECT winery_id FROM wineries)) FROM fact
UNION ALL SELECT 'countries', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 255) FROM countries
UNION ALL SELECT 'provinces', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 255) FROM provinces
UNION ALL SELECT 'regions', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 255) FROM regions
UNION ALL SELECT 'varieties', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 255) FROM varieties
UNION ALL SELECT 'tasters', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 255) FROM tasters
UNION ALL SELECT 'wineries', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 255) FROM wineries
UNION ALL SELECT 'tasters', 'twitter_handle', 'max_length', count(*) FILTER (WHERE length(twitter_handle) > 255) FROM tasters
UNION ALL SELECT 'reviews', 'title', 'max_length', count(*) FILTER (WHERE length(title) > 255) FROM fact
UNION ALL SELECT 'reviews', 'designation', 'max_length', count(*) FILTER (WHERE length(designation) > 255) FROM fact
"""

WAREHOUSE_VALUE_BY_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT country, count(*) AS review_count, avg(points / price::DOUBLE) AS mean_ratio
FROM fact JOIN geo USING (region_id)
WHERE price > 0 AND points IS NOT NULL
GROUP BY country
"""

ORIGIN_BREADTH_SQL = WAREHOUSE_CTES + """
, placed AS (
  SELECT country, province, region, winery_id, variety_id, tasters.name AS taster
  FROM fact JOIN geo USING (region_id) LEFT JOIN tasters USING (taster_id)
)
SELECT CASE grouping(country, province, region) WHEN 0 THEN 'region' WHEN 1 THEN 'province' WHEN 3 THEN 'country' ELSE 'all' END AS level,
  country, province, region, count(*) AS review_count, count(DISTINCT winery_id) AS winery_count,
  count(DISTINCT variety_id) AS variety_count, count(DISTINCT taster) AS taster_count
FROM placed GROUP BY ROLLUP (country, province, region)
"""
