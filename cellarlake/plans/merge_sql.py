"""Reference SQL for merging all delivered files into the prior dimensions (DuckDB dialect)."""

MERGE_COUNTS_SQL = r"""
WITH lines AS (SELECT DISTINCT * FROM review_lines),
staging AS (
  SELECT file_id, line_no, coalesce(country, '') AS country, coalesce(province, '') AS province,
         coalesce(region_1, '') AS region_1, coalesce(variety, '') AS variety,
         coalesce(taster_name, '') AS taster_name, coalesce(taster_twitter_handle, '') AS handle,
         coalesce(winery, '') AS winery
  FROM lines WHERE regexp_full_match(id, '[0-9]+')
),
sp AS (
  SELECT file_id, line_no, trim(upper(country)) AS country_s, trim(province) AS province_s,
         trim(region_1) AS region_s, trim(variety) AS variety_s, trim(taster_name) AS taster_s,
         trim(handle) AS handle_s, trim(winery) AS winery_s
  FROM staging
),
c_keep AS (
  SELECT s, min(s) OVER (PARTITION BY strip_accents(lower(s))) AS kept
  FROM (SELECT DISTINCT country_s AS s FROM sp WHERE country_s <> '')
),
c_new AS (
  SELECT DISTINCT kept AS name FROM c_keep
  WHERE strip_accents(lower(kept)) NOT IN (SELECT strip_accents(lower(trim(name))) FROM prior_countries)
),
countries AS (
  SELECT country_id, name FROM prior_countries
  UNION ALL
  SELECT (SELECT max(country_id) FROM prior_countries) + row_number() OVER (ORDER BY name), name FROM c_new
),
country_lookup AS (
  SELECT c_keep.s AS country_s, min(c.country_id) AS country_id
  FROM c_keep JOIN countries c ON strip_accents(lower(trim(c.name))) = strip_accents(lower(c_keep.kept))
  GROUP BY c_keep.s
),
p_keep AS (
  SELECT s, country_id, min(s) OVER (PARTITION BY strip_accents(lower(s)), country_id) AS kept
  FROM (SELECT DISTINCT sp.province_s AS s, cl.country_id FROM sp JOIN country_lookup cl USING (country_s)
        WHERE sp.province_s <> '')
),
p_new AS (
  SELECT DISTINCT kept AS name, country_id FROM p_keep k
  WHERE NOT EXISTS (SELECT 1 FROM prior_provinces p
                    WHERE strip_accents(lower(trim(p.name))) = strip_accents(lower(k.kept)) AND p.country_id = k.country_id)
),
provinces AS (
  SELECT province_id, name, country_id FROM prior_provinces
  UNION ALL
  SELECT (SELECT max(province_id) FROM prior_provinces) + row_number() OVER (ORDER BY name, country_id), name, country_id FROM p_new
),
province_lookup AS (
  SELECT k.s AS province_s, k.country_id, min(p.province_id) AS province_id
  FROM p_keep k JOIN provinces p
    ON strip_accents(lower(trim(p.name))) = strip_accents(lower(k.kept)) AND p.country_id = k.country_id
  GROUP BY k.s, k.country_id
),
r_keep AS (
  SELECT s, province_id, min(s) OVER (PARTITION BY strip_accents(lower(s)), province_id) AS kept
  FROM (SELECT DISTINCT sp.region_s AS s, pl.province_id FROM sp JOIN country_lookup cl USING (country_s)
        JOIN province_lookup pl ON pl.province_s = sp.province_s AND pl.country_id = cl.country_id
        WHERE sp.region_s <> '')
),
r_new AS (
  SELECT DISTINCT kept AS name, province_id FROM r_keep k
  WHERE NOT EXISTS (SELECT 1 FROM prior_regions r
                    WHERE strip_accents(lower(trim(r.name))) = strip_accents(lower(k.kept)) AND r.province_id = k.province_id)
),
v_keep AS (
  SELECT s, min(s) OVER (PARTITION BY strip_accents(lower(s))) AS kept
  FROM (SELECT DISTINCT variety_s AS s FROM sp WHERE variety_s <> '')
),
v_new AS (
  SELECT DISTINCT kept FROM v_keep
  WHERE strip_accents(lower(kept)) NOT IN (SELECT strip_accents(lower(trim(name))) FROM prior_varieties WHERE name IS NOT NULL)
),
w_keep AS (
  SELECT s, min(s) OVER (PARTITION BY strip_accents(lower(s))) AS kept
  FROM (SELECT DISTINCT winery_s AS s FROM sp WHERE winery_s <> '')
),
w_new AS (
  SELECT DISTINCT kept FROM w_keep
  WHERE strip_accents(lower(kept)) NOT IN (SELECT strip_accents(lower(trim(name))) FROM prior_wineries WHERE name IS NOT NULL)
),
t_pairs AS (SELECT DISTINCT taster_s, handle_s FROM sp WHERE taster_s <> ''),
t_groups AS (
  SELECT DISTINCT min(taster_s) OVER (PARTITION BY strip_accents(lower(taster_s))) AS name,
         min(handle_s) OVER (PARTITION BY strip_accents(lower(handle_s))) AS handle
  FROM t_pairs
),
t_new AS (
  SELECT * FROM t_groups g
  WHERE NOT EXISTS (SELECT 1 FROM prior_tasters t
                    WHERE strip_accents(lower(trim(t.name))) = strip_accents(lower(g.name))
                      AND strip_accents(lower(coalesce(trim(t.twitter_handle), ''))) = strip_accents(lower(g.handle)))
),
all_taster_names AS (
  SELECT name FROM prior_tasters UNION ALL SELECT name FROM t_new
),
fanout AS (
  SELECT sp.file_id, sp.line_no,
         greatest(1, (SELECT count(*) FROM all_taster_names a
                      WHERE sp.taster_s <> '' AND strip_accents(lower(trim(a.name))) = strip_accents(lower(sp.taster_s)))) AS k
  FROM sp
)
SELECT 'countries' AS table_name, (SELECT count(*) FROM prior_countries) AS prior_rows, (SELECT count(*) FROM c_new) AS added_rows
UNION ALL SELECT 'provinces', (SELECT count(*) FROM prior_provinces), (SELECT count(*) FROM p_new)
UNION ALL SELECT 'regions', (SELECT count(*) FROM prior_regions), (SELECT count(*) FROM r_new)
UNION ALL SELECT 'varieties', (SELECT count(*) FROM prior_varieties), (SELECT count(*) FROM v_new)
UNION ALL SELECT 'tasters', (SELECT count(*) FROM prior_tasters), (SELECT count(*) FROM t_new)
UNION ALL SELECT 'wineries', (SELECT count(*) FROM prior_wineries), (SELECT count(*) FROM w_new)
UNION ALL SELECT 'reviews', 0, (SELECT sum(k) FROM fanout)::BIGINT
"""

NEW_DIMENSION_MEMBERS_SQL = r"""
WITH staged AS (
  SELECT trim(upper(coalesce(country, ''))) AS c, trim(coalesce(province, '')) AS p, trim(coalesce(region_1, '')) AS r,
         trim(coalesce(variety, '')) AS v, trim(coalesce(taster_name, '')) AS t,
         trim(coalesce(taster_twitter_handle, '')) AS h, trim(coalesce(winery, '')) AS w
  FROM (SELECT DISTINCT * FROM review_lines) WHERE regexp_full_match(id, '[0-9]+')
),
shown AS (
  SELECT min(c) OVER (PARTITION BY strip_accents(lower(c))) AS c, min(p) OVER (PARTITION BY strip_accents(lower(p))) AS p,
         min(r) OVER (PARTITION BY strip_accents(lower(r))) AS r, min(v) OVER (PARTITION BY strip_accents(lower(v))) AS v,
         min(t) OVER (PARTITION BY strip_accents(lower(t))) AS t, min(h) OVER (PARTITION BY strip_accents(lower(h))) AS h,
         min(w) OVER (PARTITION BY strip_accents(lower(w))) AS w
  FROM staged
),
members AS (
  SELECT 'countries' AS table_name, c AS name, NULL AS province, NULL AS country, NULL AS twitter_handle FROM shown WHERE c <> ''
  UNION ALL SELECT 'provinces', p, NULL, c, NULL FROM shown WHERE c <> '' AND p <> ''
  UNION ALL SELECT 'regions', r, p, c, NULL FROM shown WHERE c <> '' AND p <> '' AND r <> ''
  UNION ALL SELECT 'varieties', v, NULL, NULL, NULL FROM shown WHERE v <> ''
  UNION ALL SELECT 'tasters', t, NULL, NULL, h FROM shown WHERE t <> ''
  UNION ALL SELECT 'wineries', w, NULL, NULL, NULL FROM shown WHERE w <> ''
),
existing AS (
  SELECT 'countries' AS table_name, name, NULL AS province, NULL AS country, NULL AS twitter_handle FROM prior_countries
  UNION ALL SELECT 'provinces', p.name, NULL, coalesce(c.name, ''), NULL FROM prior_provinces p JOIN prior_countries c USING (country_id)
  UNION ALL SELECT 'regions', r.name, coalesce(p.name, ''), coalesce(c.name, ''), NULL
    FROM prior_regions r JOIN prior_provinces p USING (province_id) JOIN prior_countries c USING (country_id)
  UNION ALL SELECT 'varieties', name, NULL, NULL, NULL FROM prior_varieties
  UNION ALL SELECT 'tasters', name, NULL, NULL, coalesce(twitter_handle, '') FROM prior_tasters
  UNION ALL SELECT 'wineries', name, NULL, NULL, NULL FROM prior_wineries
)
SELECT *, count(*) AS line_count FROM members m
WHERE NOT EXISTS (
  SELECT 1 FROM existing e
  WHERE e.table_name = m.table_name AND strip_accents(lower(trim(e.name))) = strip_accents(lower(m.name))
    AND strip_accents(lower(trim(e.province))) IS NOT DISTINCT FROM strip_accents(lower(m.province))
    AND strip_accents(lower(trim(e.country))) IS NOT DISTINCT FROM strip_accents(lower(m.country))
    AND strip_accents(lower(trim(e.twitter_handle))) IS NOT DISTINCT FROM strip_accents(lower(m.twitter_handle)))
GROUP BY ALL
"""
