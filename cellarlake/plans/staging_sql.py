"""Reference SQL for the line-level and delivered-file queries, in the DuckDB dialect."""

_CONTENT = (
    "country", "description", "designation", "points", "price", "province", "region_1",
    "region_2", "taster_name", "taster_twitter_handle", "title", "variety", "winery",
)
_CONTENT_LIST = ", ".join(_CONTENT)

COLLATION_COLLISIONS_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM review_lines),
staged AS (
  SELECT * FROM once WHERE regexp_full_match(id, '[0-9]+')
),
pairs AS (
  SELECT 'country' AS column_name, trim(upper(coalesce(country, ''))) AS variant FROM staged
  UNION ALL SELECT 'province', trim(coalesce(province, '')) FROM staged
  UNION ALL SELECT 'region_1', trim(coalesce(region_1, '')) FROM staged
  UNION ALL SELECT 'variety', trim(coalesce(variety, '')) FROM staged
  UNION ALL SELECT 'taster_name', trim(coalesce(taster_name, '')) FROM staged
  UNION ALL SELECT 'winery', trim(coalesce(winery, '')) FROM staged
),
counts AS (
  SELECT column_name, variant, count(*) AS line_count FROM pairs WHERE variant <> '' GROUP BY ALL
),
grouped AS (
  SELECT *, min(variant) OVER w AS kept, count(*) OVER w AS spellings FROM counts
  WINDOW w AS (PARTITION BY column_name, strip_accents(lower(variant)))
)
SELECT column_name, kept, variant, line_count FROM grouped WHERE spellings >= 2
"""

INVALID_ID_QUARANTINE_SQL = r"""
SELECT DISTINCT file_id, line_no, id,
       CASE WHEN id IS NULL OR id = '' THEN 'empty' ELSE 'non_digit' END AS reason
FROM review_lines
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]+')
"""

SOURCE_ID_CONFLICTS_SQL = rf"""
WITH once AS (SELECT DISTINCT * FROM review_lines WHERE regexp_full_match(id, '[0-9]+')),
versions AS (
  SELECT id, {_CONTENT_LIST}, count(*) AS n, min(received_at) AS f, max(received_at) AS l
  FROM once GROUP BY ALL
)
SELECT id, sum(n)::BIGINT AS line_count, count(*) AS version_count,
       min(f) AS first_received, max(l) AS last_received
FROM versions GROUP BY id HAVING count(*) >= 2
"""

REVIEW_UPSERT_LATEST_SQL = rf"""
WITH once AS (SELECT DISTINCT * FROM review_lines WHERE regexp_full_match(id, '[0-9]+')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC, line_no DESC) AS rn
  FROM once
)
SELECT id, {_CONTENT_LIST}, file_id, line_no, received_at FROM ranked WHERE rn = 1
"""

FEED_FILE_RECONCILIATION_SQL = r"""
WITH logged AS (
  SELECT file_id, count(DISTINCT line_no) AS n FROM review_lines GROUP BY file_id
),
landed AS (
  SELECT file_id, count(DISTINCT record_no) AS n FROM landing_records WHERE record_no > 0 GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.declared_records,
       (coalesce(l.n, 0) + coalesce(d.n, 0))::BIGINT AS received_records,
       CASE WHEN f.declared_records IS NULL THEN 'missing_declaration'
            WHEN f.declared_records <> coalesce(l.n, 0) + coalesce(d.n, 0) THEN 'mismatch'
            ELSE 'ok' END AS status,
       (epoch_us(f.delivered_at) - epoch_us(f.exported_at)) / 3600e6 AS late_hours
FROM feed_files f LEFT JOIN logged l USING (file_id) LEFT JOIN landed d USING (file_id)
"""

LANDING_ENCODING_CHECK_SQL = r"""
WITH files AS (
  SELECT file_id, list_reduce(list(raw ORDER BY record_no), lambda a, b: a || b) AS bytes
  FROM (SELECT DISTINCT file_id, record_no, raw FROM landing_records) GROUP BY file_id
),
hex AS (
  SELECT file_id, octet_length(bytes) AS byte_count, hex(bytes) AS h FROM files
),
byte_values AS (
  SELECT file_id, byte_count, h, unnest(range(0, byte_count)) AS i FROM hex
),
counted AS (
  SELECT file_id, min(byte_count) AS byte_count,
         count(*) FILTER (WHERE substr(h, 2 * i + 1, 1) >= '8') AS high_bytes,
         count(*) FILTER (WHERE substr(h, 2 * i + 1, 1) IN ('8', '9')) AS c1_bytes
  FROM byte_values GROUP BY file_id
)
SELECT c.file_id, f.encoding AS declared, c.byte_count, c.high_bytes, c.c1_bytes,
       try(decode(fl.bytes)) IS NOT NULL AS valid_utf8
FROM counted c JOIN feed_files f USING (file_id) JOIN files fl USING (file_id)
"""

SENDER_DELIVERY_PROFILE_SQL = r"""
WITH files AS (
  SELECT *, trim(sender) AS sender_s,
         (epoch_us(delivered_at) - epoch_us(exported_at)) / 3600e6 AS delay_hours
  FROM feed_files
),
lines AS (
  SELECT file_id, count(DISTINCT line_no) AS n FROM review_lines GROUP BY file_id
)
SELECT min(sender_s) AS sender, count(*) AS file_count,
       count(*) FILTER (WHERE delay_hours >= 24) AS late_files,
       avg(delay_hours) AS mean_delay_hours,
       count(*) FILTER (WHERE declared_records IS NULL) AS undeclared_files,
       coalesce(sum(l.n), 0)::BIGINT AS logged_lines
FROM files f LEFT JOIN lines l USING (file_id)
GROUP BY strip_accents(lower(sender_s))
"""

TASTER_HANDLE_CHANGES_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM review_lines WHERE regexp_full_match(id, '[0-9]+')),
s AS (
  SELECT trim(coalesce(taster_name, '')) AS n, trim(coalesce(taster_twitter_handle, '')) AS h, received_at FROM once
),
pairs AS (
  SELECT strip_accents(lower(n)) AS nk, min(n) AS name, min(h) AS handle, min(received_at) AS first_seen,
         max(received_at) AS last_seen, count(*) AS line_count
  FROM s WHERE n <> '' AND h <> '' GROUP BY strip_accents(lower(n)), strip_accents(lower(h))
)
SELECT min(name) OVER (PARTITION BY nk) AS taster, handle, first_seen, last_seen, line_count
FROM pairs QUALIFY count(*) OVER (PARTITION BY nk) >= 2
"""

_CONTENT = ("country", "description", "designation", "points", "price", "province", "region_1", "region_2", "taster_name",
            "taster_twitter_handle", "title", "variety", "winery")
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER v THEN '{c}' END" for c in _CONTENT)

REVIEW_VERSION_HISTORY_SQL = f"""
WITH once AS (
  SELECT DISTINCT id, received_at, file_id, line_no, {", ".join(_CONTENT)} FROM review_lines WHERE regexp_full_match(id, '[0-9]+')
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _CONTENT)} AS starts
  FROM once WINDOW w AS (PARTITION BY id ORDER BY received_at, file_id, line_no)
),
numbered AS (
  SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY id ORDER BY received_at, file_id, line_no) AS INTEGER) AS version FROM marked
),
versions AS (
  SELECT id, version, min(received_at) AS valid_from, count(*) AS line_count, {", ".join(_CONTENT)} FROM numbered GROUP BY ALL
)
SELECT id, version, valid_from, lead(valid_from) OVER v AS valid_to, line_count,
  CASE WHEN version > 1 THEN concat_ws(',', {_CHANGED}) END AS changed_fields, {", ".join(_CONTENT)}
FROM versions WINDOW v AS (PARTITION BY id ORDER BY version)
"""
