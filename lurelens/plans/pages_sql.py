"""Expected-result SQL (DuckDB dialect) for the submission and fetch-log jobs
(views ``url_submissions`` and ``page_fetches``).  Jobs that parse HTML have
no entry here; their tests compare against the standard-library parser."""

from __future__ import annotations

from lurelens.plans.corpus_sql import WS

_BRACKETED = r"regexp_matches(auth, '^\[[^\]]*\](:.*)?$')"
_IPV4 = r"'^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$'"


def checked_urls_sql(source: str, raw_col: str) -> str:
    """``source`` (a query) with url (normalised or NULL) and reason added."""
    octet = [f"TRY_CAST(regexp_extract(host, {_IPV4}, {i}) AS INTEGER)" for i in range(1, 5)]
    ipv4 = (f"(regexp_matches(host, {_IPV4}) AND {octet[0]} <= 255 AND {octet[1]} <= 255 "
            f"AND {octet[2]} <= 255 AND {octet[3]} <= 255)")
    private_v4 = (f"({octet[0]} IN (127, 10) OR ({octet[0]} = 172 AND {octet[1]} BETWEEN 16 AND 31) "
                  f"OR ({octet[0]} = 192 AND {octet[1]} = 168) OR ({octet[0]} = 169 AND {octet[1]} = 254))")
    digits = "substr(portpart, 2)"
    port_ok = (f"(regexp_matches({digits}, '^[0-9]{{1,9}}$') "
               f"AND TRY_CAST({digits} AS INTEGER) BETWEEN 1 AND 65535)")
    return f"""
WITH t0 AS (SELECT *, regexp_replace({raw_col}, '^[{WS}]+|[{WS}]+$', '', 'g') AS trimmed FROM ({source})),
t1 AS (SELECT *, regexp_extract(trimmed, '(?s)^[A-Za-z]+://([^/?#]*)', 1) AS auth FROM t0),
t2 AS (SELECT *,
         lower(CASE WHEN {_BRACKETED} THEN regexp_extract(auth, '^(\\[[^\\]]*\\])', 1)
                    ELSE regexp_extract(auth, '^([^:]*)', 1) END) AS host,
         CASE WHEN {_BRACKETED} THEN regexp_extract(auth, '^\\[[^\\]]*\\](.*)$', 1)
              ELSE regexp_extract(auth, '^[^:]*(.*)$', 1) END AS portpart FROM t1),
t3 AS (SELECT *,
         CASE WHEN {raw_col} IS NULL OR trimmed = '' THEN 'missing'
              WHEN NOT regexp_matches(trimmed, '(?i)^https?://') THEN 'bad_scheme'
              WHEN host = '' THEN 'bad_host'
              WHEN host IN ('localhost', '[::1]') OR ({ipv4} AND {private_v4}) THEN 'private_host'
              WHEN starts_with(portpart, ':') AND NOT coalesce({port_ok}, false) THEN 'bad_port'
         END AS reason,
         regexp_replace(trimmed, '(?s)#.*$', '') AS nofrag FROM t2)
SELECT * EXCLUDE (trimmed, auth, host, portpart, nofrag, reason),
       CASE WHEN reason IS NULL THEN lower(regexp_extract(nofrag, '(?s)^([A-Za-z]+://[^/?#]*)', 1))
            || regexp_extract(nofrag, '(?s)^[A-Za-z]+://[^/?#]*(.*)$', 1) END AS norm_url,
       reason
FROM t3
"""


def host_sql(url: str) -> str:
    """SQL for the host part of a normalised URL."""
    return f"lower(regexp_extract({url}, '://([^/?#:]*)', 1))"


VALIDATE_URLS_SQL = ("SELECT raw_url, norm_url AS url, reason FROM ("
                     + checked_urls_sql("SELECT DISTINCT url AS raw_url FROM url_submissions", "raw_url")
                     + ")")

_ONCE = "SELECT DISTINCT ON (submission_id) * FROM url_submissions ORDER BY submission_id"

INGEST_SUBMISSIONS_SQL = ("SELECT submission_id, norm_url AS url, submitted_at, received_at, channel, reason "
                          "FROM (" + checked_urls_sql(_ONCE, "url") + ")")

_VALID = ("SELECT DISTINCT submission_id, norm_url AS url, submitted_at FROM ("
          + checked_urls_sql("SELECT submission_id, url, submitted_at FROM url_submissions", "url")
          + ") WHERE reason IS NULL")

_URL_STATS = (f"SELECT url, count(DISTINCT submission_id) AS submissions, min(submitted_at) AS first_submitted_at, "
              f"max(submitted_at) AS last_submitted_at FROM ({_VALID}) GROUP BY url")

TOP_SUBMITTED_URLS_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY submissions DESC, url) AS INTEGER) AS rank, "
                          f"url, submissions, first_submitted_at, last_submitted_at FROM ({_URL_STATS}) "
                          f"ORDER BY submissions DESC, url LIMIT 20")

URLS_TO_FETCH_SQL = (f"SELECT url, {host_sql('url')} AS host, submissions, first_submitted_at "
                     f"FROM ({_URL_STATS}) WHERE url NOT IN (SELECT url FROM page_fetches WHERE url IS NOT NULL)")

_FETCHES_ONCE = "SELECT DISTINCT ON (fetch_id) * FROM page_fetches ORDER BY fetch_id"

_LATEST = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) "
           f"AS rn FROM ({_FETCHES_ONCE})) WHERE rn = 1")

LATEST_FETCH_PER_URL_SQL = f"""
WITH once AS ({_FETCHES_ONCE}), latest AS ({_LATEST}),
counts AS (SELECT url, count(*) AS attempts,
                  sum(CASE WHEN status_code = 200 AND octet_length(body) > 0 THEN 1 ELSE 0 END) AS ok_attempts
           FROM once GROUP BY url)
SELECT l.url, l.fetch_id, l.fetched_at, l.status_code, l.error, c.attempts, c.ok_attempts
FROM latest l JOIN counts c USING (url)
"""

STATUS_GATE_SQL = (f"SELECT fetch_id, status_code, CASE WHEN status_code = 200 THEN body END AS body "
                   f"FROM ({_FETCHES_ONCE})")

FETCH_PAGES_SQL = f"""
WITH urls AS (SELECT DISTINCT url FROM ({_VALID})), latest AS ({_LATEST})
SELECT u.url, l.fetch_id, l.status_code, l.body,
       CASE WHEN l.fetch_id IS NULL THEN 'not_fetched' ELSE l.error END AS error
FROM urls u LEFT JOIN latest l USING (url)
"""

SUBMISSION_LATENCY_SQL = """
WITH once AS (SELECT DISTINCT submission_id, submitted_at, received_at, channel FROM url_submissions),
delays AS (SELECT channel, CAST(submitted_at AS DATE) AS day, epoch_us(received_at) - epoch_us(submitted_at) AS d
           FROM once),
ranked AS (SELECT *, count(*) OVER (PARTITION BY channel, day ORDER BY d) AS reached,
                  count(*) OVER (PARTITION BY channel, day) AS n FROM delays)
SELECT channel, day, count(*) AS submissions,
       min(d) FILTER (100 * reached >= 50 * n) / 1e6 AS p50, min(d) FILTER (100 * reached >= 95 * n) / 1e6 AS p95,
       min(d) FILTER (100 * reached >= 99 * n) / 1e6 AS p99, max(d) / 1e6 AS max_delay
FROM ranked GROUP BY channel, day
"""
