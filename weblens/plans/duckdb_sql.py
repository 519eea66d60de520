"""The queries written as DuckDB SQL over the same tables.

Each constant is a complete query that reads the tables as views named
``log_lines``, ``request_feed``, ``host_labels``... and returns the rows the
Spark query of the same name must return.  They are written the plain way -
a recursive CTE walks session anchors one by one - so they make an independent
check of the distributed plans in ``weblens.plans.queries``.  The tests run
both and compare.
"""

from __future__ import annotations

# Typed requests of every log line, as in parse_access_log.
_PARSED = r"""
toks AS (
  SELECT line_id, log_file, regexp_extract_all(value, '[^ \t\r\n\x0B\f]+') AS k FROM log_lines
),
fields AS (
  SELECT line_id, log_file,
    k[1] AS host,
    CASE WHEN starts_with(k[4], '[') THEN substr(k[4], 2) ELSE k[4] END AS ts_text,
    CASE WHEN ends_with(k[5], ']') THEN substr(k[5], 1, length(k[5]) - 1) ELSE k[5] END AS utc_offset,
    CASE WHEN starts_with(k[6], '"') THEN substr(k[6], 2) ELSE k[6] END AS method,
    k[7] AS tok6, k[8] AS tok7, k[9] AS tok8, k[10] AS tok9,
    coalesce(ends_with(k[7], '"'), false) AS short
  FROM toks
),
clock AS (
  SELECT *, regexp_extract(ts_text, '^(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$',
                           ['d', 'mon', 'y', 'hh', 'mi', 'ss']) AS m
  FROM fields
),
clock_parts AS (
  SELECT *, try_cast(m.d AS INTEGER) AS d_, try_cast(m.y AS INTEGER) AS y_,
    list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(m.mon)) AS mon_,
    try_cast(m.hh AS INTEGER) AS hh_, try_cast(m.mi AS INTEGER) AS mi_, try_cast(m.ss AS INTEGER) AS ss_
  FROM clock
),
requests_all AS (
  SELECT line_id, log_file, host,
    CASE WHEN mon_ IS NOT NULL AND hh_ <= 23 AND mi_ <= 59 AND ss_ <= 59 AND d_ >= 1
              AND d_ <= day(last_day(make_date(y_, mon_, 1)))
         THEN make_timestamp(y_, mon_, d_, hh_, mi_, ss_) END AS ts,
    utc_offset, method,
    CASE WHEN short THEN substr(tok6, 1, length(tok6) - 1) ELSE tok6 END AS path,
    CASE WHEN short THEN NULL
         WHEN ends_with(tok7, '"') THEN substr(tok7, 1, length(tok7) - 1) ELSE tok7 END AS protocol,
    CASE WHEN regexp_full_match(CASE WHEN short THEN tok7 ELSE tok8 END, '[0-9]+')
         THEN try_cast(CASE WHEN short THEN tok7 ELSE tok8 END AS INTEGER) END AS status,
    CASE WHEN regexp_full_match(CASE WHEN short THEN tok8 ELSE tok9 END, '[0-9]+')
         THEN try_cast(CASE WHEN short THEN tok8 ELSE tok9 END AS BIGINT) END AS bytes
  FROM clock_parts
),
requests AS (
  SELECT * FROM requests_all
  WHERE host IS NOT NULL AND ts IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL
),
hits AS (
  SELECT line_id, host, CAST(epoch(ts) AS BIGINT) AS t, path FROM requests WHERE status = 200
)"""

_REQUEST_COLUMNS = "line_id, host, ts, utc_offset, method, path, protocol, status, bytes"


def _anchored(length_s: int, hits: str = "hits", suffix: str = "") -> str:
    """CTEs ``anchors{suffix}`` and ``sessions{suffix}`` over a hits relation."""
    return f"""
anchors{suffix}(host, session_start) AS (
  SELECT host, min(t) FROM {hits} GROUP BY host
  UNION ALL
  SELECT a.host, min(h.t) FROM anchors{suffix} a
  JOIN {hits} h ON h.host = a.host AND h.t >= a.session_start + {length_s}
  GROUP BY a.host
),
assigned{suffix} AS (
  SELECT h.*, a.session_start FROM {hits} h JOIN anchors{suffix} a
    ON h.host = a.host AND h.t >= a.session_start AND h.t < a.session_start + {length_s}
),
sessions{suffix} AS (
  SELECT host, session_start, list_sort(list(DISTINCT path)) AS pages
  FROM assigned{suffix} GROUP BY host, session_start
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts)


_DETAILS = """
details AS (
  SELECT host, session_start, pages,
    CAST(row_number() OVER (PARTITION BY host ORDER BY session_start) AS INTEGER) AS session_no,
    count(*) OVER (PARTITION BY host) AS n_sessions,
    session_start - lag(session_start) OVER (PARTITION BY host ORDER BY session_start) AS gap_s,
    CAST(len(pages) AS INTEGER) AS n_pages
  FROM sessions
)"""

_REPORT = """
counts AS (SELECT host, pages, count(*) AS n_repeats FROM sessions GROUP BY host, pages),
totals AS (SELECT host, count(*) AS n_sessions FROM sessions GROUP BY host),
peers AS (SELECT pages, list_sort(list(DISTINCT host)) AS hosts FROM sessions GROUP BY pages),
report AS (
  SELECT c.host, t.n_sessions, c.pages, c.n_repeats, p.hosts
  FROM counts c JOIN totals t USING (host) JOIN peers p USING (pages)
)"""

PARSED_REQUESTS_SQL = _with(_PARSED) + f"\nSELECT {_REQUEST_COLUMNS} FROM requests_all"

PARSED_REQUESTS_NO_PROTOCOL_SQL = _with(_PARSED) + r"""
SELECT line_id, host, ts, utc_offset, method,
  CASE WHEN ends_with(tok6, '"') THEN substr(tok6, 1, length(tok6) - 1) ELSE tok6 END AS path,
  CAST(NULL AS VARCHAR) AS protocol,
  CASE WHEN regexp_full_match(tok7, '[0-9]+') THEN try_cast(tok7 AS INTEGER) END AS status,
  CASE WHEN regexp_full_match(tok8, '[0-9]+') THEN try_cast(tok8 AS BIGINT) END AS bytes
FROM (SELECT r.*, f.tok6, f.tok7, f.tok8 FROM requests_all r JOIN fields f USING (line_id))"""

WELL_FORMED_REQUESTS_SQL = _with(_PARSED) + f"\nSELECT {_REQUEST_COLUMNS} FROM requests"

SUCCESSFUL_REQUESTS_SQL = _with(_PARSED) + f"\nSELECT {_REQUEST_COLUMNS} FROM requests WHERE status = 200"

HITS_SQL = _with(_PARSED) + "\nSELECT line_id, host, t, path FROM hits"

HITS_TRUE_INSTANT_SQL = _with(_PARSED) + r"""
SELECT line_id, host,
  CAST(epoch(ts) AS BIGINT)
    - (CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(substr(utc_offset, 2, 2) AS BIGINT) * 3600 + CAST(substr(utc_offset, 4, 2) AS BIGINT) * 60) AS t,
  path
FROM requests WHERE status = 200 AND regexp_full_match(utc_offset, '[+-][0-9]{4}')"""

INGEST_QUALITY_SQL = _with(_PARSED) + """
SELECT log_file, count(*) AS n_lines,
  count(*) FILTER (WHERE host IS NOT NULL AND ts IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL) AS n_well_formed,
  count(*) FILTER (WHERE NOT (host IS NOT NULL AND ts IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL)) AS n_malformed,
  count(*) FILTER (WHERE host IS NOT NULL AND ts IS NOT NULL AND path IS NOT NULL AND status = 200) AS n_hits
FROM requests_all GROUP BY log_file"""

DISTINCT_HOSTS_SQL = _with(_PARSED) + "\nSELECT count(DISTINCT host) AS n_hosts FROM hits"

SESSIONIZED_HITS_SQL = _with(_PARSED, _anchored(3600)) + """
SELECT line_id, host, t, path, session_start FROM assigned"""

SESSION_PAGES_SQL = _with(_PARSED, _anchored(3600)) + "\nSELECT host, session_start, pages FROM sessions"

IDLE_SESSIONIZED_HITS_SQL = _with(_PARSED) + """,
secs AS (SELECT DISTINCT host, t FROM hits),
marks AS (
  SELECT host, t, CASE WHEN lag(t) OVER (PARTITION BY host ORDER BY t) IS NULL
                         OR t - lag(t) OVER (PARTITION BY host ORDER BY t) >= 3600 THEN t END AS opens
  FROM secs
),
starts AS (
  SELECT host, t, max(opens) OVER (PARTITION BY host ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM marks
)
SELECT h.line_id, h.host, h.t, h.path, s.session_start FROM hits h JOIN starts s USING (host, t)"""

SESSION_DETAILS_SQL = _with(_PARSED, _anchored(3600), _DETAILS) + "\nSELECT * FROM details"

LONG_GAP_SESSIONS_SQL = _with(_PARSED, _anchored(3600), _DETAILS) + """
SELECT host, session_start, pages, gap_s FROM details WHERE gap_s IS NULL OR gap_s > 3600"""

HOST_REPEATS_SQL = _with(_PARSED, _anchored(3600)) + """
SELECT host, pages, count(*) AS n_repeats FROM sessions GROUP BY host, pages"""

SHARED_BEHAVIOURS_SQL = _with(_PARSED, _anchored(3600)) + """
SELECT pages, count(*) AS n_occurrences, list_sort(list(DISTINCT host)) AS hosts FROM sessions GROUP BY pages"""

HOST_BEHAVIOURS_SQL = _with(_PARSED, _anchored(3600), _REPORT) + "\nSELECT * FROM report"

HOST_BEHAVIOURS_COUNTED_SQL = _with(_PARSED, _anchored(3600), _REPORT) + """
SELECT host, n_sessions, pages, n_repeats, CAST(len(hosts) AS BIGINT) AS n_hosts FROM report"""

BEHAVIOUR_REPEAT_LISTING_SQL = _with(_PARSED, _anchored(3600), _REPORT) + """
SELECT pages, n_repeats, hosts FROM report"""

HOST_BEHAVIOURS_HUMANS_SQL = _with(_PARSED) + """,
labels AS (SELECT host, arg_max(is_robot, labeled_at) AS is_robot FROM host_labels GROUP BY host),
human_hits AS (
  SELECT * FROM hits WHERE host NOT IN (SELECT host FROM labels WHERE is_robot = 1)
),""" + _anchored(3600, "human_hits").strip() + "," + _REPORT.strip() + "\nSELECT * FROM report"

FIRST_SESSIONS_SQL = _with(_PARSED) + """,
first_t AS (SELECT host, min(t) AS t0 FROM hits GROUP BY host)
SELECT h.host, f.t0 AS session_start, list_sort(list(DISTINCT h.path)) AS pages, 0 AS session_no
FROM hits h JOIN first_t f ON h.host = f.host AND h.t < f.t0 + 86400
GROUP BY h.host, f.t0"""

HOST_PROFILES_SQL = _with(_PARSED, _anchored(86400)) + """,
counts AS (SELECT host, pages, count(*) AS n_repeats FROM sessions GROUP BY host, pages)
SELECT host, list({'pages': pages, 'n_repeats': n_repeats} ORDER BY pages) AS behaviours
FROM counts GROUP BY host"""

HOST_GAP_STATS_SQL = _with(_PARSED, _anchored(3600), _DETAILS) + """
SELECT host, count(*) AS n_gaps, min(gap_s) AS min_gap_s, max(gap_s) AS max_gap_s,
  avg(gap_s) AS mean_gap_s, CAST(median(gap_s) AS DOUBLE) AS median_gap_s
FROM details WHERE gap_s IS NOT NULL GROUP BY host"""

BEHAVIOUR_REVISIT_GAPS_SQL = _with(_PARSED, _anchored(3600)) + """,
d AS (
  SELECT host, pages, session_start,
    session_start - lag(session_start) OVER (PARTITION BY host, pages ORDER BY session_start) AS diff
  FROM sessions
)
SELECT host, pages, count(*) AS n_repeats, min(session_start) AS first_start, max(session_start) AS last_start,
  min(diff) AS min_revisit_s, (max(session_start) - min(session_start)) / (count(*) - 1) AS mean_revisit_s
FROM d GROUP BY host, pages HAVING count(*) >= 2"""

BEHAVIOUR_POPULARITY_DAILY_SQL = _with(_PARSED, _anchored(3600)) + """
SELECT DATE '1970-01-01' + CAST(floor(session_start / 86400) AS INTEGER) AS day, pages,
  count(*) AS n_occurrences, count(DISTINCT host) AS n_hosts
FROM sessions GROUP BY 1, 2"""

PAGE_SESSION_COUNTS_SQL = _with(_PARSED, _anchored(3600)) + """,
by_path AS (SELECT path, count(*) AS n_hits, count(DISTINCT host) AS n_hosts FROM hits GROUP BY path),
in_sessions AS (SELECT p AS path, count(*) AS n_sessions FROM (SELECT unnest(pages) AS p FROM sessions) GROUP BY p)
SELECT b.path, b.n_hits, b.n_hosts, coalesce(s.n_sessions, 0) AS n_sessions
FROM by_path b LEFT JOIN in_sessions s USING (path)"""

TOP_BEHAVIOURS_SQL = _with(_PARSED, _anchored(3600)) + """,
c AS MATERIALIZED (SELECT pages, count(*) AS n_occurrences, count(DISTINCT host) AS n_hosts FROM sessions GROUP BY pages),
r AS (SELECT *, row_number() OVER (ORDER BY n_occurrences DESC, pages ASC) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, pages, n_occurrences, n_hosts FROM r WHERE rk <= 20"""

HOST_ACTIVITY_SQL = _with(_PARSED, _anchored(3600)) + """,
a AS (SELECT host, count(*) AS n_hits, min(t) AS first_t, max(t) AS last_t FROM hits GROUP BY host),
c AS (SELECT host, pages, count(*) AS n FROM sessions GROUP BY host, pages),
b AS (SELECT host, sum(n) AS n_sessions, count(*) AS n_behaviours, count(*) FILTER (WHERE n >= 2) AS n_repeated_behaviours
      FROM c GROUP BY host)
SELECT a.host, a.n_hits, a.first_t, a.last_t, CAST(coalesce(b.n_sessions, 0) AS BIGINT) AS n_sessions,
  coalesce(b.n_behaviours, 0) AS n_behaviours, coalesce(b.n_repeated_behaviours, 0) AS n_repeated_behaviours
FROM a LEFT JOIN b USING (host)"""

BEHAVIOUR_TRANSITIONS_SQL = _with(_PARSED, _anchored(3600)) + """,
p AS (
  SELECT host, pages AS from_pages, lead(pages) OVER (PARTITION BY host ORDER BY session_start) AS to_pages
  FROM sessions
)
SELECT from_pages, to_pages, count(*) AS n_transitions, count(DISTINCT host) AS n_hosts
FROM p WHERE to_pages IS NOT NULL GROUP BY from_pages, to_pages"""

_COOLDOWN = """
ordered AS (
  SELECT host, pages, session_start, n_sessions,
    row_number() OVER (PARTITION BY host, pages ORDER BY session_start) AS rn
  FROM details
),
kept(host, pages, session_start, n_sessions, rn) AS (
  SELECT host, pages, session_start, n_sessions, rn FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.host, o.pages, o.session_start, o.n_sessions, o.rn
  FROM kept k JOIN ordered o ON o.host = k.host AND o.pages = k.pages
  WHERE o.rn = (SELECT min(o2.rn) FROM ordered o2
                WHERE o2.host = k.host AND o2.pages = k.pages AND o2.session_start > k.session_start + 385000)
)"""

BEHAVIOUR_COOLDOWN_SQL = _with(_PARSED, _anchored(3600), _DETAILS, _COOLDOWN) + """
SELECT host, pages, session_start, n_sessions FROM kept"""

REPORT_SESSIONS_SQL = _with(_PARSED, _anchored(2592000), _DETAILS, _COOLDOWN) + """
SELECT host, pages, session_start, n_sessions FROM kept"""

_FEED_ROWS = r"""
feed_valid AS (
  SELECT event_id, regexp_replace(host, '^ +| +$', '', 'g') AS host, ts, utc_offset, method, path, protocol,
    status, bytes, received_at
  FROM request_feed
  WHERE length(regexp_replace(host, '^ +| +$', '', 'g')) > 0 AND ts IS NOT NULL AND path IS NOT NULL
    AND status BETWEEN 100 AND 599 AND (bytes IS NULL OR bytes >= 0)
),
feed_rows AS (
  SELECT * FROM feed_valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

INGESTED_FEED_SQL = _with(_FEED_ROWS) + """
SELECT event_id, host, ts, utc_offset, method, path, protocol, status, bytes, received_at FROM feed_rows"""

FEED_QUALITY_SQL = r"""
WITH marked AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS day,
    NOT (coalesce(length(regexp_replace(host, '^ +| +$', '', 'g')) > 0, false) AND ts IS NOT NULL
         AND path IS NOT NULL AND coalesce(status BETWEEN 100 AND 599, false)
         AND (bytes IS NULL OR bytes >= 0)) AS invalid,
    row_number() OVER (PARTITION BY event_id ORDER BY received_at) > 1 AS redelivered,
    coalesce(epoch(received_at) - epoch(ts) > 3600, false) AS late
  FROM request_feed
)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE invalid) AS n_invalid,
  count(*) FILTER (WHERE redelivered) AS n_redelivered, count(*) FILTER (WHERE late) AS n_late
FROM marked GROUP BY day"""

_UNIFIED = """
log_true AS (
  SELECT line_id, host,
    CAST(epoch(ts) AS BIGINT)
      - (CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
        * (CAST(substr(utc_offset, 2, 2) AS BIGINT) * 3600 + CAST(substr(utc_offset, 4, 2) AS BIGINT) * 60) AS t,
    path
  FROM requests WHERE status = 200 AND regexp_full_match(utc_offset, '[+-][0-9]{4}')
),
unified AS (
  SELECT 'log' AS source, line_id AS id, host, t, path FROM log_true
  UNION ALL
  SELECT 'feed', event_id, host, CAST(floor(epoch(ts)) AS BIGINT), path FROM feed_rows WHERE status = 200
)"""

UNIFIED_HITS_SQL = _with(_PARSED, _FEED_ROWS, _UNIFIED) + "\nSELECT source, id, host, t, path FROM unified"

UNIFIED_SESSIONS_SQL = _with(_PARSED, _FEED_ROWS, _UNIFIED, _anchored(3600, "unified", "_u")) + """
SELECT host, session_start, list_sort(list(DISTINCT path)) AS pages,
  count(*) FILTER (WHERE source = 'log') AS n_log_hits, count(*) FILTER (WHERE source = 'feed') AS n_feed_hits
FROM assigned_u GROUP BY host, session_start"""

HOST_TIMELINE_SQL = _with(_PARSED) + """
SELECT host, list({'t': t, 'path': path} ORDER BY t, path) AS hits FROM hits GROUP BY host"""

SORTED_HITS_SQL = _with(_PARSED) + "\nSELECT line_id, host, t, path FROM hits ORDER BY t, host, path"

RUNNING_HOSTS_SQL = _with(_PARSED, _anchored(3600)) + """,
o AS (
  SELECT host, session_start, pages,
    row_number() OVER (PARTITION BY pages ORDER BY host, session_start) - 1 AS occurrence_no
  FROM sessions
)
SELECT o.host, o.session_start, o.pages, o.occurrence_no,
  (SELECT list_sort(list(DISTINCT p.host)) FROM o p WHERE p.pages = o.pages AND p.occurrence_no <= o.occurrence_no) AS hosts_so_far
FROM o"""

_STORED = """
usable AS (SELECT * FROM session_store WHERE pages IS NOT NULL AND len(pages) > 0),
stored AS (
  SELECT host, session_start, list_sort(list_distinct(pages)) AS pages, written_at FROM usable
  QUALIFY row_number() OVER (PARTITION BY host, session_start ORDER BY written_at DESC) = 1
)"""

COMPACTED_STORE_SQL = _with(_STORED) + """
SELECT host, session_start, pages,
  CAST(row_number() OVER (PARTITION BY host ORDER BY session_start) AS INTEGER) AS session_no,
  count(*) OVER (PARTITION BY host) AS n_sessions, written_at
FROM stored"""

MERGED_STORE_SQL = _with(_PARSED, _anchored(3600), _STORED) + """,
first_hit AS (SELECT host, min(t) AS first_t FROM hits GROUP BY host),
merged AS (
  SELECT host, session_start, pages FROM sessions
  UNION ALL
  SELECT s.host, s.session_start, s.pages FROM stored s LEFT JOIN first_hit f USING (host)
  WHERE f.first_t IS NULL OR s.session_start < f.first_t
)
SELECT host, session_start, pages,
  CAST(row_number() OVER (PARTITION BY host ORDER BY session_start) AS INTEGER) AS session_no,
  count(*) OVER (PARTITION BY host) AS n_sessions
FROM merged"""

INCREMENTAL_REQUESTS_SQL = _with(_PARSED) + f"""
SELECT {_REQUEST_COLUMNS} FROM requests
WHERE log_file NOT IN (SELECT log_file FROM load_manifest WHERE state = 'done')"""

SIMILAR_HOST_PAIRS_SQL = _with(_PARSED) + """,
hp AS (SELECT DISTINCT host, path FROM hits),
sizes AS (SELECT host, count(*) AS n FROM hp GROUP BY host HAVING count(*) >= 10),
members AS (SELECT hp.host, hp.path, s.n FROM hp JOIN sizes s USING (host)),
shared AS (
  SELECT a.host AS host_a, b.host AS host_b, count(*) AS common, any_value(a.n) AS na, any_value(b.n) AS nb
  FROM members a JOIN members b ON a.path = b.path AND a.host < b.host
  GROUP BY a.host, b.host
)
SELECT host_a, host_b, common / (na + nb - common) AS jaccard FROM shared
WHERE common / (na + nb - common) >= 0.6"""

HOST_COMPONENTS_SQL = _with(_PARSED, _anchored(3600)) + """,
ms AS (SELECT DISTINCT pages, host FROM sessions WHERE len(pages) >= 2),
edges AS (SELECT DISTINCT a.host AS src, b.host AS dst FROM ms a JOIN ms b USING (pages)),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
nodes AS (SELECT DISTINCT host FROM sessions)
SELECT n.host, least(n.host, coalesce(min(r.dst), n.host)) AS component
FROM nodes n LEFT JOIN reach r ON r.src = n.host GROUP BY n.host"""

SESSION_ENTRY_EXIT_SQL = _with(_PARSED, _anchored(3600)) + """,
per_session AS (
  SELECT host, session_start, arg_min(path, (t, path)) AS entry_path, arg_max(path, (t, path)) AS exit_path
  FROM assigned GROUP BY host, session_start
)
SELECT entry_path, exit_path, count(*) AS n_sessions, count(DISTINCT host) AS n_hosts
FROM per_session GROUP BY entry_path, exit_path"""

ERROR_HOTSPOTS_SQL = _with(_PARSED) + """
SELECT path, DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS day,
  count(*) FILTER (WHERE status < 500) AS n_client_errors,
  count(*) FILTER (WHERE status >= 500) AS n_server_errors,
  count(DISTINCT host) AS n_hosts
FROM requests WHERE status BETWEEN 400 AND 599 GROUP BY 1, 2"""

HOURLY_TRAFFIC_SQL = _with(_PARSED) + """,
labels AS (SELECT host, arg_max(is_robot, labeled_at) AS is_robot FROM host_labels GROUP BY host),
tagged AS (
  SELECT CAST(floor((CAST(epoch(r.ts) AS BIGINT) % 86400) / 3600) AS INTEGER) AS hour,
    CASE WHEN l.is_robot = 1 THEN 'robot' WHEN l.is_robot = 0 THEN 'person' ELSE 'unlabelled' END AS host_class,
    r.host, r.status
  FROM requests r LEFT JOIN labels l USING (host)
)
SELECT hour, host_class, count(*) AS n_requests, count(*) FILTER (WHERE status = 200) AS n_hits,
  count(DISTINCT host) AS n_hosts
FROM tagged GROUP BY hour, host_class"""

_FEED_HITS = """
feed_hits AS (
  SELECT event_id AS line_id, host, CAST(floor(epoch(ts)) AS BIGINT) AS t, path FROM feed_rows WHERE status = 200
)"""

FEED_SESSIONS_SQL = _with(_FEED_ROWS, _FEED_HITS, _anchored(3600, "feed_hits")) + """
SELECT host, session_start, pages FROM sessions"""

FEED_POPULARITY_SQL = _with(_FEED_ROWS, _FEED_HITS, _anchored(3600, "feed_hits")) + """
SELECT pages, count(*) AS n_occurrences, count(DISTINCT host) AS n_hosts FROM sessions GROUP BY pages"""

FEED_IDLE_SESSIONS_SQL = _with(_FEED_ROWS, _FEED_HITS) + """,
secs AS (SELECT DISTINCT host, t FROM feed_hits),
marks AS (
  SELECT host, t, CASE WHEN lag(t) OVER (PARTITION BY host ORDER BY t) IS NULL
                         OR t - lag(t) OVER (PARTITION BY host ORDER BY t) >= 3600 THEN t END AS opens
  FROM secs
),
starts AS (
  SELECT host, t, max(opens) OVER (PARTITION BY host ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM marks
)
SELECT h.host, s.session_start, max(h.t) AS last_t, list_sort(list(DISTINCT h.path)) AS pages, count(*) AS n_hits
FROM feed_hits h JOIN starts s USING (host, t) GROUP BY h.host, s.session_start"""

SESSION_LENGTH_STATS_SQL = _with(_PARSED, _anchored(3600)) + """,
per_session AS (
  SELECT host, session_start, max(t) - session_start AS duration_s, count(*) AS hits
  FROM assigned GROUP BY host, session_start
)
SELECT host, count(*) AS n_sessions, avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s,
  avg(hits) AS mean_hits, count(*) FILTER (WHERE hits = 1) AS single_hit_sessions
FROM per_session GROUP BY host"""

CRAWLER_COVERAGE_SQL = _with(_PARSED) + """,
labels AS (SELECT host, arg_max(is_robot, labeled_at) AS is_robot FROM host_labels GROUP BY host),
site AS (SELECT count(DISTINCT path) AS n FROM hits)
SELECT h.host, count(DISTINCT h.path) AS n_paths, count(DISTINCT h.path) / any_value(site.n) AS coverage,
  count(*) FILTER (WHERE h.path = '/robots.txt') AS n_robots_txt
FROM hits h JOIN labels l ON l.host = h.host AND l.is_robot = 1, site
GROUP BY h.host"""

NOVEL_SESSIONS_SQL = _with(_PARSED, _anchored(3600)) + """,
ordered AS (
  SELECT host, session_start, pages, row_number() OVER (PARTITION BY host ORDER BY session_start) AS rn
  FROM sessions
),
walk(host, rn, seen, kept) AS (
  SELECT host, rn, pages, true FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.host, o.rn,
    CASE WHEN list_has_any(w.seen, o.pages) THEN w.seen ELSE list_concat(w.seen, o.pages) END,
    NOT list_has_any(w.seen, o.pages)
  FROM walk w JOIN ordered o ON o.host = w.host AND o.rn = w.rn + 1
)
SELECT o.host, o.session_start, o.pages FROM walk w JOIN ordered o USING (host, rn) WHERE w.kept"""

TOP_BEHAVIOURS_EXACT_SQL = _with(_PARSED, _anchored(3600)) + """,
c AS MATERIALIZED (SELECT pages, count(*) AS n FROM sessions GROUP BY pages),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, pages ASC) AS rk FROM c)
SELECT pages, CAST(n AS DOUBLE) AS n_est FROM r WHERE rk <= 20"""

FREQUENT_PAGE_SETS_SQL = _with(_PARSED, _anchored(3600)) + """,
baskets AS MATERIALIZED (SELECT pages FROM sessions),
total AS (SELECT count(*) AS n, CAST(ceil(0.01 * count(*)) AS BIGINT) AS min_n FROM baskets),
singles AS MATERIALIZED (
  SELECT p AS item, count(*) AS c FROM (SELECT unnest(pages) AS p FROM baskets)
  GROUP BY p HAVING count(*) >= (SELECT min_n FROM total)
),
itemsets(items, c) AS (
  SELECT [item], c FROM singles
  UNION ALL
  SELECT x.items, x.c FROM (
    SELECT list_append(f.items, s.item) AS items,
      (SELECT count(*) FROM baskets b WHERE list_has_all(b.pages, list_append(f.items, s.item))) AS c
    FROM itemsets f JOIN singles s ON s.item > f.items[-1]
  ) x WHERE x.c >= (SELECT min_n FROM total)
)
SELECT items, c AS n_sessions, c / (SELECT n FROM total) AS support FROM itemsets"""

ASSOCIATION_RULES_SQL = FREQUENT_PAGE_SETS_SQL.replace(
    "\nSELECT items, c AS n_sessions, c / (SELECT n FROM total) AS support FROM itemsets", """,
frequent AS MATERIALIZED (SELECT items, c FROM itemsets),
splits AS (
  SELECT f.items, f.c, u.consequent, list_filter(f.items, lambda x: x <> u.consequent) AS antecedent
  FROM frequent f, unnest(f.items) AS u(consequent) WHERE len(f.items) >= 2
)
SELECT s.antecedent, s.consequent, s.c / a.c AS confidence,
  (s.c / a.c) / (one.c / (SELECT n FROM total)) AS lift, s.c / (SELECT n FROM total) AS support
FROM splits s JOIN frequent a ON a.items = s.antecedent JOIN frequent one ON one.items = [s.consequent]
WHERE s.c / a.c >= 0.5""")

FIRST_SESSIONS_JSON_LINES_SQL = _with(_PARSED) + """,
first_t AS (SELECT host, min(t) AS t0 FROM hits GROUP BY host),
fs AS (
  SELECT h.host, f.t0 AS session_start, list_sort(list(DISTINCT h.path)) AS pages, 0 AS session_no
  FROM hits h JOIN first_t f ON h.host = f.host AND h.t < f.t0 + 86400 GROUP BY h.host, f.t0
)
SELECT to_json({'host': host, 'session_start': session_start, 'pages': pages, 'session_no': session_no}) AS line
FROM fs"""

HOST_REPEATS_KEYED_LINES_SQL = _with(_PARSED, _anchored(3600)) + """
SELECT to_json(host) || chr(9) || to_json([to_json(pages)::JSON, to_json(count(*))::JSON]) AS line
FROM sessions GROUP BY host, pages"""

DAILY_SITE_REPORT_SQL = _with(_PARSED, _anchored(3600)) + """,
once AS (
  SELECT any_value(r) AS r FROM requests r JOIN log_lines l USING (line_id) GROUP BY l.log_file, l.line_no, l.value
),
totals AS (
  SELECT CAST(r.ts AS DATE) AS day, count(*) AS n_requests, count(*) FILTER (r.status = 200) AS n_hits,
         CAST(coalesce(sum(r.bytes), 0) AS BIGINT) AS n_bytes
  FROM once GROUP BY 1
),
host_days AS (SELECT DISTINCT host, CAST(make_timestamp(t * 1000000) AS DATE) AS day FROM hits),
hosts AS (SELECT day, count(*) AS n_hosts FROM host_days GROUP BY day),
new_hosts AS (SELECT day, count(*) AS n_new_hosts FROM (SELECT min(day) AS day FROM host_days GROUP BY host) GROUP BY day),
begun AS (
  SELECT CAST(make_timestamp(session_start * 1000000) AS DATE) AS day, count(*) AS n_sessions FROM sessions GROUP BY 1
)
SELECT day, n_requests, n_hits, n_bytes, coalesce(n_hosts, 0) AS n_hosts, coalesce(n_new_hosts, 0) AS n_new_hosts,
       coalesce(n_sessions, 0) AS n_sessions
FROM totals LEFT JOIN hosts USING (day) LEFT JOIN new_hosts USING (day) LEFT JOIN begun USING (day)"""
