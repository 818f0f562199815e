"""DuckDB SQL reference implementations of the text queries, used in tests. Each follows the naive definition."""

from __future__ import annotations

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


STRONG_SECRETS_SQL = r"""
WITH rules(place, kind, pattern, least) AS (VALUES
  (1, 'assign', '(?i:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 6),
  (2, 'access', '(AKIA[A-Z0-9]+)', 20),
  (3, 'hex', '([0-9a-f]+)', 24)),
matches AS (
  SELECT doc_id, place, kind, least, unnest(range(len(gaps))) AS number, length(unnest(gaps)) AS gap,
         length(unnest(wholes)) AS whole, length(unnest(secrets)) AS size
  FROM (SELECT *, regexp_split_to_array(text, pattern) AS gaps, regexp_extract_all(text, pattern) AS wholes,
               regexp_extract_all(text, pattern, 1) AS secrets FROM documents, rules)),
spans AS (
  SELECT *, sum(gap + whole) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
  FROM matches QUALIFY size >= least)
SELECT doc_id, count(*) FILTER (WHERE kind = 'assign') AS n_assign, count(*) FILTER (WHERE kind = 'access') AS n_access,
       count(*) FILTER (WHERE kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || (stop - whole) || ':' || stop, ',' ORDER BY stop - whole, place), ''))
         AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
  SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

URL_FILTER_SQL = rf"""
WITH rules(rule_host, rule_path, ruling) AS (VALUES
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
split AS (
  SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
addresses AS (SELECT page_id, {_ascii_lower_sql("part.host")} AS host, part.path FROM split),
listed AS (
  SELECT *, nullif(regexp_extract(
    host, '(?:^|\.)((?:ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(?:com|net|org))$', 1
  ), '') AS blocked_domain
  FROM addresses)
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule,
       coalesce(ruling, IF(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM listed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY length(rule) DESC
"""

ARCHIVE_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
digested AS (
  SELECT *, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
         nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
  FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
         ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || substr(bits, 1 + 5 * i, 5) AS INT)]
          FOR i IN range(32)], ''
       ) AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM digested
"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
  QUALIFY place = 0 OR place + 4 <= n_words),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
held AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
  SELECT a.doc_id AS near, b.doc_id AS far FROM held a JOIN held b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, near) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, far FROM reached JOIN links USING (near))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(near) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
