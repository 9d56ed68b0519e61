"""Reference SQL (DuckDB) for the ballot page lookup, over a ``ballot_pages`` view."""

from __future__ import annotations

BALLOT_PAGE_SELECT_SQL = """
WITH wanted AS (
  SELECT CAST(y AS INTEGER) AS year,
         'https://halls.example.org/awards/circuit00-a0/hof_' || CAST(y AS VARCHAR) || '.shtml' AS url
  FROM range(1936, 2027) t(y)
), ranked AS (
  SELECT url, page_id, http_status, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY url) AS BIGINT) AS fetches
  FROM ballot_pages
)
SELECT w.year, w.url, r.page_id, r.http_status, r.fetched_at, COALESCE(r.fetches, 0) AS fetches
FROM wanted w LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON w.url = r.url
"""
