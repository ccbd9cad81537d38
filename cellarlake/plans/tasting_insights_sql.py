"""Reference SQL for the tasting insights, in the DuckDB dialect."""

from cellarlake.plans.exploration_sql import _COERCED, CLEAN_CTES

VINTAGE_PROFILE_SQL = CLEAN_CTES + r""",
rest AS (
  SELECT *, CASE WHEN starts_with(lower(title), lower(trim(winery))) THEN substr(title, length(trim(winery)) + 1)
                 ELSE title END AS behind
  FROM clean
)
SELECT country,
       TRY_CAST(regexp_extract(behind, '(^|[^\p{L}\p{N}])((19|20)[0-9]{2})($|[^\p{L}\p{N}])', 2) AS INTEGER) AS vintage,
       count(*) AS review_count, avg(points) AS mean_points,
       quantile_cont(points, 0.5) AS median_points, quantile_cont(price, 0.5) AS median_price
FROM rest GROUP BY ALL
"""

VARIETY_NOTE_TERMS_SQL = CLEAN_CTES + r""",
words AS (
  SELECT variety, unnest(list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{M}]+'))) AS word
  FROM clean WHERE description <> 'N/A - Desconocido'
),
counts AS (
  SELECT variety, word, count(*)::HUGEINT AS a, (SELECT count(*) FROM words o WHERE o.word = words.word)::HUGEINT AS b
  FROM words GROUP BY variety, word
),
sizes AS (SELECT variety, count(*)::HUGEINT AS n, (SELECT count(*) FROM clean)::HUGEINT AS total FROM clean GROUP BY variety),
ranked AS (
  SELECT variety, row_number() OVER (PARTITION BY variety ORDER BY a * total - b * n DESC, word) AS position, word,
         a::BIGINT AS review_count, a / n - b / total AS excess
  FROM counts JOIN sizes USING (variety) WHERE a * total > b * n
)
SELECT * FROM ranked WHERE position <= 10
"""

_WINE = "country, province, region_1, winery, designation, variety"

WINE_VINTAGE_TRENDS_SQL = f"WITH rated AS (SELECT DISTINCT {_COERCED} FROM review_lines)," + r"""
rest AS (
  SELECT *, CASE WHEN starts_with(lower(title), lower(trim(winery))) THEN substr(title, length(trim(winery)) + 1)
                 ELSE title END AS behind
  FROM rated WHERE winery IS NOT NULL
),
dated AS (
  SELECT *, TRY_CAST(regexp_extract(behind, '(^|[^\p{L}\p{N}])((19|20)[0-9]{2})($|[^\p{L}\p{N}])', 2) AS INTEGER) AS vintage FROM rest
),
vintages AS (
  SELECT """ + ", ".join(f"coalesce({c}, 'N/A - Desconocido') AS {c}" for c in _WINE.split(", ")) + """,
    vintage, count(*) AS review_count, avg(points) AS mean_points, avg(price) AS mean_price
  FROM dated WHERE vintage IS NOT NULL GROUP BY ALL
)
SELECT *, lag(vintage) OVER w AS previous_vintage, lag(mean_points) OVER w AS previous_points, lag(mean_price) OVER w AS previous_price
FROM vintages """ + f"WINDOW w AS (PARTITION BY {_WINE} ORDER BY vintage) QUALIFY previous_vintage IS NOT NULL\n"
