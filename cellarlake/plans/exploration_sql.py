"""Reference SQL for the exploration queries, in the DuckDB dialect.

Each constant is a complete query over a view named ``review_lines``.  The
tests run it in DuckDB and compare with the Spark result.  Bins, whiskers
and bands are written from their definitions (bounds tests, filtered
minima), independently of the arithmetic the Spark operators use.
"""

_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', "
    "'#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _text(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _number(c: str) -> str:
    value = f"TRY_CAST(regexp_extract({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE)"
    return (
        f"CASE WHEN {c} IN {_TOKENS} THEN NULL "
        f"WHEN regexp_full_match({c}, '{_NUMBER}') AND isfinite({value}) THEN {value} END"
    )


_CONTENT = (
    "country", "description", "designation", "points", "price", "province", "region_1",
    "region_2", "taster_name", "taster_twitter_handle", "title", "variety", "winery",
)
_COERCED = ",\n    ".join(
    (_number(c) if c in ("points", "price") else _text(c)) + f" AS {c}" for c in _CONTENT
)
_FILLED = ",\n    ".join(
    (f"coalesce({c}, (SELECT m_{c} FROM med)) AS {c}" if c in ("points", "price") else f"coalesce({c}, 'N/A - Desconocido') AS {c}")
    for c in _CONTENT
)

CLEAN_CTES = f"""
WITH once AS (
  SELECT DISTINCT * FROM review_lines
),
coerced AS (
  SELECT {_COERCED}
  FROM once
),
dedup AS (
  SELECT DISTINCT * FROM coerced
),
med AS (
  SELECT quantile_cont(points, 0.5) AS m_points, quantile_cont(price, 0.5) AS m_price FROM dedup
),
clean AS (
  SELECT {_FILLED}
  FROM dedup
),
capped AS (
  SELECT * FROM clean WHERE price <= 73
),
malbec AS (
  SELECT * FROM clean WHERE country = 'Argentina' AND regexp_matches(variety, 'malbec', 'i')
),
capped_malbec AS (
  SELECT * FROM malbec WHERE price <= 73
)
"""

EXPLORATION_CLEAN_SQL = CLEAN_CTES + "SELECT * FROM clean"

IMPUTATION_MEDIANS_SQL = CLEAN_CTES + """
SELECT quantile_cont(price, 0.5) AS median_price, count(price) AS price_values,
       quantile_cont(points, 0.5) AS median_points, count(points) AS points_values
FROM dedup
"""

DUPLICATE_COUNT_SQL = CLEAN_CTES + """
SELECT (SELECT count(*) FROM once) AS rows_before,
       (SELECT count(*) FROM once) - (SELECT count(*) FROM dedup) AS duplicates,
       (SELECT count(*) FROM dedup) AS rows_after
"""

_RAW_FIELDS = ("id",) + _CONTENT
_RAW_MISSING = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS})" for c in _RAW_FIELDS)


def _nulls(cols) -> str:
    return " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)


CLEANING_STAGE_SHAPES_SQL = CLEAN_CTES + f"""
SELECT 'read' AS stage, count(*) AS row_count, 14 AS column_count, {_RAW_MISSING} AS missing_cells FROM once
UNION ALL SELECT 'drop_id', count(*), 13, {_nulls(_CONTENT)} FROM coerced
UNION ALL SELECT 'deduplicated', count(*), 13, {_nulls(_CONTENT)} FROM dedup
UNION ALL SELECT 'filled', count(*), 13, {_nulls(_CONTENT)} FROM clean
UNION ALL SELECT 'capped', count(*), 13, {_nulls(_CONTENT)} FROM capped
"""

NULL_PROFILE_SQL = CLEAN_CTES + "\n UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_cells,
       count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS}) AS missing_cells,
       count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS blank_cells, count(*) AS total_cells FROM once"""
    for c in _RAW_FIELDS
)

PRICE_PARSE_PROFILE_SQL = CLEAN_CTES + f"""
SELECT price AS raw_price, count(*) AS line_count,
       CASE WHEN regexp_full_match(price, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(10,2)) END AS warehouse_price,
       {_number('price')} AS exploration_price
FROM once GROUP BY price
"""

POINTS_PARSE_PROFILE_SQL = CLEAN_CTES + f"""
SELECT points AS raw_points, count(*) AS line_count,
       CASE WHEN regexp_full_match(points, '[0-9]+') THEN TRY_CAST(points AS INTEGER) END AS warehouse_points,
       {_number('points')} AS exploration_points
FROM once GROUP BY points
"""

PRICE_POINTS_SCATTER_SQL = CLEAN_CTES + "SELECT points, price, count(*) AS n FROM capped GROUP BY points, price"

PRICE_POINTS_FIT_SQL = CLEAN_CTES + """
SELECT count(*) AS n,
       CASE WHEN regr_sxx(price, points) > 0 THEN regr_slope(price, points) END AS slope,
       CASE WHEN regr_sxx(price, points) > 0 THEN regr_intercept(price, points) END AS intercept,
       CASE WHEN regr_sxx(price, points) > 0 AND regr_syy(price, points) > 0
            THEN regr_sxy(price, points) / sqrt(regr_sxx(price, points) * regr_syy(price, points)) END AS r
FROM capped
"""

PRICE_POINTS_FIT_BY_COUNTRY_SQL = CLEAN_CTES + """
SELECT country, count(*) AS n,
       CASE WHEN regr_sxx(price, points) > 0 THEN regr_slope(price, points) END AS slope,
       CASE WHEN regr_sxx(price, points) > 0 THEN regr_intercept(price, points) END AS intercept,
       CASE WHEN regr_sxx(price, points) > 0 AND regr_syy(price, points) > 0
            THEN regr_sxy(price, points) / sqrt(regr_sxx(price, points) * regr_syy(price, points)) END AS r
FROM capped GROUP BY country
"""

PRICE_POINTS_BAND_SQL = CLEAN_CTES + """
, fit AS (
  SELECT count(*) AS n, avg(points) AS mx, min(points) AS lo, max(points) AS hi,
         regr_slope(price, points) AS slope, regr_intercept(price, points) AS intercept,
         regr_sxx(price, points) AS sxx
  FROM capped
), res AS (
  SELECT sum(power(price - (intercept + slope * points), 2)) AS see,
         sum(power(price - (intercept + slope * points), 2) * (points - mx)) AS seeu,
         sum(power(price - (intercept + slope * points), 2) * power(points - mx, 2)) AS seeuu
  FROM capped, fit
), grid AS (
  SELECT i, lo + i * (hi - lo) / 99 AS x0, n, mx, slope, intercept, sxx, see, seeu, seeuu
  FROM fit, res, range(0, 100) t(i) WHERE n > 0 AND sxx > 0
), v AS (
  SELECT i, x0, intercept + slope * x0 AS f,
         see / (n * n) + 2 * (x0 - mx) * seeu / (n * sxx) + power(x0 - mx, 2) * seeuu / (sxx * sxx) AS var
  FROM grid
)
SELECT i::INTEGER AS position, x0 AS x, f AS fit, f - 1.959964 * sqrt(var) AS lower, f + 1.959964 * sqrt(var) AS upper FROM v
"""


def _histogram(source: str, col: str) -> str:
    return f"""
, hsub AS (SELECT {col} AS x FROM {source}),
rng AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM hsub HAVING count(*) > 0
), edges AS (
  SELECT b AS bin, (b - 1) * ((hi - lo) / 15) + lo AS lo_e,
         CASE WHEN b = 15 THEN hi ELSE b * ((hi - lo) / 15) + lo END AS hi_e
  FROM rng, range(1, 16) t(b)
)
SELECT bin::INTEGER AS bin, lo_e AS lo, hi_e AS hi,
       (SELECT count(*) FROM hsub WHERE x >= lo_e AND (x < hi_e OR (bin = 15 AND x <= hi_e))) AS review_count
FROM edges
"""


SCORE_HISTOGRAM_SQL = CLEAN_CTES + _histogram("malbec", "points")
CAPPED_PRICE_HISTOGRAM_SQL = CLEAN_CTES + _histogram("capped", "price")

SCORE_KDE_SQL = CLEAN_CTES + """
, st AS (
  SELECT count(*) AS n, stddev_samp(points) AS sd, min(points) AS lo, max(points) AS hi,
         count(DISTINCT points) AS d FROM malbec
), g AS (
  SELECT i AS position, lo + i * (hi - lo) / 199 AS gx, n, sd * pow(n, -0.2) AS h, lo, hi
  FROM st, range(0, 200) t(i) WHERE d >= 2
)
SELECT position::INTEGER AS position, gx AS x,
       sum(exp(-0.5 * power((gx - m.points) / h, 2)) / sqrt(2 * pi())) / (n * h) * n * (hi - lo) / 15 AS height
FROM g, malbec m GROUP BY position, gx, n, h, lo, hi
"""

SCORE_SUMMARY_SQL = CLEAN_CTES + """
SELECT count(*) AS review_count, quantile_cont(points, 0.5) AS median_points,
       'Mediana: ' || printf('%.1f', quantile_cont(points, 0.5)) AS label
FROM malbec
"""


def _box(source: str, by: str | None) -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    join = f"JOIN q USING ({by})" if by else ", q"
    return f"""
, q AS (
  SELECT {key}count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3
  FROM {source} {group}
), b AS (
  SELECT {key}min(n) AS n, min(q1) AS q1, min(median) AS median, min(q3) AS q3,
         min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
         count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outlier_count
  FROM {source} {join} {group}
)
"""


PRICE_BOX_SQL = CLEAN_CTES + _box("capped_malbec", None) + """
SELECT n, q1, median, q3, lower_whisker, upper_whisker FROM b WHERE n > 0
"""

PRICE_BOX_OUTLIERS_SQL = CLEAN_CTES + _box("capped_malbec", None) + """
SELECT title, winery, price FROM capped_malbec, b WHERE price < lower_whisker OR price > upper_whisker
"""

PRICE_STRIP_SQL = CLEAN_CTES + """
SELECT description, price,
       (2.0 * ('0x' || substr(md5(description), 1, 8))::UBIGINT / 4294967295.0 - 1.0) * 0.1 AS "offset"
FROM capped_malbec
"""

VALUE_BY_COUNTRY_SQL = CLEAN_CTES + """
, top AS (
  SELECT country FROM clean GROUP BY country ORDER BY count(*) DESC, country LIMIT 10
)
SELECT country, avg(points / price) AS mean_ratio, printf('%.2f', avg(points / price)) AS label
FROM clean WHERE country IN (SELECT country FROM top) AND price > 0
GROUP BY country ORDER BY mean_ratio DESC
"""

VARIETY_VALUE_RANKING_SQL = CLEAN_CTES + """
SELECT variety, count(*) AS review_count, avg(points / price) AS mean_ratio
FROM clean WHERE price > 0 GROUP BY variety
"""

_TASTER_RANK = """
, ranked AS (
  SELECT taster_name, count(*) AS review_count FROM clean WHERE taster_name <> 'N/A - Desconocido'
  GROUP BY taster_name ORDER BY review_count DESC, taster_name LIMIT 5
), pos AS (
  SELECT *, row_number() OVER (ORDER BY review_count DESC, taster_name) AS position FROM ranked
), tcap AS (
  SELECT * FROM capped WHERE taster_name IN (SELECT taster_name FROM ranked)
)
"""

TASTER_PRICE_BOX_SQL = CLEAN_CTES + _TASTER_RANK + _box("tcap", "taster_name") + """
SELECT position::INTEGER AS position, taster_name AS taster, review_count, coalesce(b.n, 0) AS n,
       q1, median, q3, lower_whisker, upper_whisker
FROM pos LEFT JOIN b USING (taster_name)
"""

TASTER_PRICE_OUTLIERS_SQL = CLEAN_CTES + _TASTER_RANK + _box("tcap", "taster_name") + """
SELECT taster_name AS taster, title, price FROM tcap JOIN b USING (taster_name)
WHERE price < lower_whisker OR price > upper_whisker
"""

TASTER_SCORE_PROFILE_SQL = CLEAN_CTES + """
SELECT taster_name AS taster, count(*) AS review_count, avg(points) AS mean_points,
       quantile_cont(points, 0.5) AS median_points, quantile_cont(price, 0.5) AS median_price
FROM clean GROUP BY taster_name
"""

POINTS_DISTRIBUTION_BY_COUNTRY_SQL = CLEAN_CTES + """
SELECT country, points, count(*) AS review_count FROM clean GROUP BY country, points
"""

PRICE_CAP_SHARE_BY_COUNTRY_SQL = CLEAN_CTES + """
SELECT country, count(*) AS n, count(*) FILTER (WHERE price > 73) AS above_cap,
       count(*) FILTER (WHERE price > 73) / count(*) AS share
FROM clean GROUP BY country
"""

PRICE_IQR_FENCE_SQL = CLEAN_CTES + """
, q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM clean)
SELECT count(*) AS n, min(q1) AS q1, min(q3) AS q3, min(q3 + 1.5 * (q3 - q1)) AS fence,
       count(*) FILTER (WHERE price > q3 + 1.5 * (q3 - q1)) / count(*) AS share_above_fence,
       count(*) FILTER (WHERE price > 73) / count(*) AS share_above_cap
FROM clean, q
"""

COUNTRY_PRICE_BOX_SQL = CLEAN_CTES + _box("clean", "country") + """
SELECT country, n, q1, median, q3, lower_whisker, upper_whisker, outlier_count FROM b
"""

COUNTRY_PRICE_OUTLIERS_SQL = CLEAN_CTES + _box("clean", "country") + """
SELECT country, title, winery, price, upper_whisker FROM clean JOIN b USING (country) WHERE price > upper_whisker
"""

PRICE_OUTLIERS_OVER_TIME_SQL = f"""
WITH coerced AS (
  SELECT {_COERCED},
    exported_at
  FROM (SELECT DISTINCT * FROM review_lines) LEFT JOIN feed_files USING (file_id)
),
dedup AS (
  SELECT {", ".join(_CONTENT)}, min(exported_at) AS exported_at FROM coerced GROUP BY ALL
),
clean AS (
  SELECT exported_at, coalesce(price, (SELECT quantile_cont(price, 0.5) FROM dedup)) AS price FROM dedup
),
fence AS (
  SELECT quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS upper FROM clean
)
SELECT date_trunc('month', exported_at)::DATE AS export_month, count(*) AS review_count,
       avg((price > (SELECT upper FROM fence))::INT) AS share_above_fence, avg((price > 73)::INT) AS share_above_cap,
       quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS month_fence
FROM clean GROUP BY 1
"""

VALUE_BOX_SQL = CLEAN_CTES.rstrip() + ", ratios AS (SELECT country, points / price AS price FROM clean WHERE price > 0)" + _box("ratios", "country") + """
SELECT country, n, q1, median, q3, lower_whisker, upper_whisker, outlier_count FROM b
"""

KNOWN_REVIEWS_BY_FILE_SQL = f"""
WITH coerced AS (SELECT {_COERCED}, file_id, received_at FROM (SELECT DISTINCT * FROM review_lines)),
held AS (SELECT {", ".join(_CONTENT)}, file_id, count(*) AS lines FROM coerced GROUP BY ALL),
files AS (SELECT file_id, row_number() OVER (ORDER BY min(received_at), file_id) AS nth FROM coerced GROUP BY file_id),
ranked AS (SELECT file_id, lines, nth = min(nth) OVER (PARTITION BY {", ".join(_CONTENT)}) AS is_new FROM held JOIN files USING (file_id))
SELECT file_id, CAST(sum(lines) AS BIGINT) AS line_count, count(*) FILTER (WHERE is_new) AS new_reviews,
  count(*) FILTER (WHERE NOT is_new) AS known_reviews, CAST(sum(lines) - count(*) AS BIGINT) AS repeated_lines
FROM ranked GROUP BY file_id
"""

BEST_BUYS_SQL = f"""
WITH rated AS (
  SELECT DISTINCT {_COERCED} FROM review_lines
),
offers AS (
  SELECT coalesce(variety, 'N/A - Desconocido') AS variety, coalesce(title, 'N/A - Desconocido') AS title,
    coalesce(winery, 'N/A - Desconocido') AS winery, points, price
  FROM rated WHERE points IS NOT NULL AND price > 0
)
SELECT * FROM offers o WHERE NOT EXISTS (
  SELECT 1 FROM offers b WHERE b.variety = o.variety AND b.points >= o.points AND b.price <= o.price
    AND (b.points > o.points OR b.price < o.price))
"""
