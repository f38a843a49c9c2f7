"""Page-view queries over the ``pageview_lines`` table of a folder.

Each function takes a session and the folder holding the tables and returns
a DataFrame; jobs that write files use a new folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.parsing import unicode_decimal_digits
from tessera.operators import pageviews as pv
from tessera.plans import inputs, pageview_jobs
from tessera.session import fresh_dir

_PROVENANCE = ("file_name", "line_no", "received_at")


def _raw(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return inputs.pageview_lines(spark, folder, *columns)


def _cleaned(spark: SparkSession, folder: str, main_only: bool = False) -> DataFrame:
    return pv.clean_pageviews(_raw(spark, folder, "line"), main_only=main_only)


def _totals(spark: SparkSession, folder: str, main_only: bool = False) -> DataFrame:
    return pv.page_totals(_cleaned(spark, folder, main_only))


def parse_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable log line as typed rows, with its file, line number and arrival time."""
    return pv.parse_pageviews(_raw(spark, folder, *_PROVENANCE, "line"), keep=_PROVENANCE)


def filter_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows without codes holding a literal backslash-dot."""
    return pv.filter_projects(parse_pageviews(spark, folder))


def filter_projects_main_only(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows of main projects only (codes without a dot)."""
    return pv.filter_projects(parse_pageviews(spark, folder), main_only=True)


def page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and visit sum per page."""
    return _totals(spark, folder)


def titles_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return pv.titles_per_language(_totals(spark, folder))


def avg_visits_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return pv.avg_visits_per_language(_totals(spark, folder))


def language_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return pv.language_popularity(_totals(spark, folder))


def language_average_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return pv.language_average_ranking(_totals(spark, folder))


def language_popularity_main_only(spark: SparkSession, folder: str) -> DataFrame:
    return pv.language_popularity(_totals(spark, folder, main_only=True))


def language_average_ranking_main_only(spark: SparkSession, folder: str) -> DataFrame:
    return pv.language_average_ranking(_totals(spark, folder, main_only=True))


def language_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pv.language_summary(_totals(spark, folder))


def language_visit_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's share of all distinct titles and of all visits, from one set of page totals."""
    return pv.language_visit_share(_totals(spark, folder))


def project_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return pv.project_popularity(_cleaned(spark, folder))


def project_visit_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's share of its language's visits, where the project is the dotted suffix of the code."""
    return pv.project_visit_share(pv.project_popularity(_cleaned(spark, folder)))


def top_pages_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return pv.top_pages_per_language(_totals(spark, folder), k=10)


# Relative standard deviation asked of the distinct-title sketch. Spark sizes
# the sketch from it: 0.0135 gives 2^13 registers, whose standard error is
# about 1.15%, so an estimate stays within 5% of the exact count with more
# than four standard errors to spare, at half the buffer of a 1% request.
APPROX_TITLES_RSD = 0.0135


def approx_titles_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per language, within 5% of the exact count."""
    return pv.approx_titles_per_language(_cleaned(spark, folder), rsd=APPROX_TITLES_RSD)


# Accuracy of the visit quantiles: the returned value's rank is within m/1000
# of the exact rank for a language with m pages, ten times inside an
# allowance of m/100 + 1, with a tenth of the sketch a 10000 request keeps.
VISIT_QUANTILE_ACCURACY = 1000


def approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: page count and approximate median and 99th percentile of page visits."""
    return pv.approx_visit_quantiles(_totals(spark, folder), accuracy=VISIT_QUANTILE_ACCURACY)


def pageview_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every raw line; short and excluded lines are also written to a quarantine table."""
    return pageview_jobs.validation_job(
        _raw(spark, folder, *_PROVENANCE, "line"), fresh_dir(spark, "pageview_quarantine")
    )


def pageview_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each file line once, as its earliest-received copy."""
    first = pv.first_arrivals(_raw(spark, folder))
    return first.select("file_name", "line_no", "file_hour", "received_at", "line")


def hourly_page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and page, lines and visits, each log line counted once."""
    return pv.hourly_page_totals(pv.first_arrivals(_raw(spark, folder)))


def hourly_language_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and language, lines, distinct titles and visits, each log line counted once."""
    return pv.hourly_language_visits(pv.hourly_page_totals(pv.first_arrivals(_raw(spark, folder))))


def hourly_visit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and language, visits and their change from exactly one hour before."""
    return pv.hourly_visit_trend(hourly_language_visits(spark, folder))


def hourly_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and language, the ten most visited pages, each log line counted once."""
    return pv.hourly_top_pages(pv.hourly_page_totals(pv.first_arrivals(_raw(spark, folder))), k=10)


def hourly_language_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, languages ranked by mean visits per distinct title, each log line counted once."""
    hourly = pv.hourly_language_visits(pv.hourly_page_totals(pv.first_arrivals(_raw(spark, folder))))
    return pv.hourly_language_ranking(hourly)


# --- jobs that stage text -------------------------------------------------------------

def page_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page totals staged as ``language title<TAB>n_records visits`` text and read back."""
    return pageview_jobs.page_totals_job(_raw(spark, folder, "line"), fresh_dir(spark, "page_totals_job"), "page_totals_job")


def trending_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and language, the ten pages whose visits rose most over the day before."""
    return pageview_jobs.trending_pages_job(_raw(spark, folder), fresh_dir(spark, "trending_pages"), "trending_pages")


def missing_log_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every period for which a log host delivered no hourly file."""
    return pv.missing_hours(_raw(spark, folder, "file_name", "file_hour"))


def late_visit_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days and languages whose published visits were corrected for lines that arrived too late."""
    return pageview_jobs.late_visit_correction_job(_raw(spark, folder), fresh_dir(spark, "late_visits"), "late_visits")


def visit_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's hourly visits forecast for the last known day and for the day after it."""
    return pageview_jobs.visit_forecast_job(_raw(spark, folder), fresh_dir(spark, "visit_forecast"), "visit_forecast")


def page_visits_cell_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table with each page's hourly totals loaded into it."""
    return pageview_jobs.page_visits_cell_load_job(_raw(spark, folder), inputs.cells_path(folder),
                                                   fresh_dir(spark, "page_visit_cells"), "page_visit_cells")


def page_totals_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Page totals written as staged text lines and loaded back into typed rows."""
    return pageview_jobs.page_totals_job(_raw(spark, folder, "line"), fresh_dir(spark, "page_totals_text"), "page_totals_text")


def named_output_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and averages saved under two names; only ``average`` is read back."""
    return pageview_jobs.named_output_roundtrip(_totals(spark, folder), fresh_dir(spark, "named_outputs"))


def language_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-stage distinct-title report, written as sorted text."""
    return pageview_jobs.language_popularity_job(_raw(spark, folder, "line"), fresh_dir(spark, "language_popularity"), "language_popularity")


def language_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-stage mean-visits report, written as sorted text."""
    return pageview_jobs.language_average_job(_raw(spark, folder, "line"), fresh_dir(spark, "language_average"), "language_average")


# --- expected results as DuckDB SQL, over the table ``pageview_lines`` -----------------
# Used by the tests to check the queries above; each names what it computes.

_ND_DIGITS, _ND_VALUES = unicode_decimal_digits()
_WS = "[ \\t\\n\\v\\f\\r]"
_FIELDS = f"regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}+')"
_VISITS_TEXT = f"translate(f[3], '{_ND_DIGITS}', '{_ND_VALUES}')"
_VISITS_INT = (f"CASE WHEN regexp_full_match({_VISITS_TEXT}, '[+-]?[0-9]+') "
               f"THEN TRY_CAST({_VISITS_TEXT} AS INTEGER) END")


def _parsed_sql(source: str) -> str:
    return f"""
SELECT file_name, line_no, file_hour, received_at, f[1] AS code, lower(split_part(f[1], '.', 1)) AS language,
       f[2] AS title, CAST(coalesce({_VISITS_INT}, 0) AS BIGINT) AS visits
FROM (SELECT *, {_FIELDS} AS f FROM {source})
WHERE len(f) >= 4
"""


_EXCLUDED = "contains(code, '\\.')"
PARSED_PAGEVIEWS_SQL = _parsed_sql("pageview_lines")
CLEANED_PAGEVIEWS_SQL = f"SELECT * FROM ({PARSED_PAGEVIEWS_SQL}) WHERE NOT {_EXCLUDED}"
MAIN_PROJECT_PAGEVIEWS_SQL = f"SELECT * FROM ({PARSED_PAGEVIEWS_SQL}) WHERE NOT contains(code, '.')"

PARSE_PAGEVIEWS_SQL = f"""
SELECT file_name, line_no, received_at, code, language, title, visits FROM ({PARSED_PAGEVIEWS_SQL})
"""
FILTER_PROJECTS_SQL = f"""
SELECT file_name, line_no, received_at, code, language, title, visits FROM ({CLEANED_PAGEVIEWS_SQL})
"""
FILTER_PROJECTS_MAIN_ONLY_SQL = f"""
SELECT file_name, line_no, received_at, code, language, title, visits FROM ({MAIN_PROJECT_PAGEVIEWS_SQL})
"""


def _totals_sql(rows: str) -> str:
    return f"""
SELECT language, title, CAST(count(*) AS BIGINT) AS n_records, CAST(sum(visits) AS BIGINT) AS visits
FROM ({rows}) GROUP BY language, title
"""


PAGE_TOTALS_SQL = _totals_sql(CLEANED_PAGEVIEWS_SQL)
MAIN_PROJECT_PAGE_TOTALS_SQL = _totals_sql(MAIN_PROJECT_PAGEVIEWS_SQL)

TITLES_PER_LANGUAGE_SQL = f"""
SELECT language, CAST(count(*) AS BIGINT) AS n_titles FROM ({PAGE_TOTALS_SQL}) GROUP BY language
"""
AVG_VISITS_PER_LANGUAGE_SQL = f"""
SELECT language, CAST(sum(visits) AS DOUBLE) / count(*) AS avg_visits FROM ({PAGE_TOTALS_SQL}) GROUP BY language
"""
LANGUAGE_POPULARITY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_titles, language FROM ({PAGE_TOTALS_SQL})
GROUP BY language ORDER BY n_titles DESC, language
"""
LANGUAGE_AVERAGE_RANKING_SQL = f"""
SELECT CAST(sum(visits) AS DOUBLE) / count(*) AS avg_visits, language FROM ({PAGE_TOTALS_SQL})
GROUP BY language ORDER BY avg_visits DESC, language
"""
LANGUAGE_POPULARITY_MAIN_ONLY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_titles, language FROM ({MAIN_PROJECT_PAGE_TOTALS_SQL})
GROUP BY language ORDER BY n_titles DESC, language
"""
LANGUAGE_AVERAGE_RANKING_MAIN_ONLY_SQL = f"""
SELECT CAST(sum(visits) AS DOUBLE) / count(*) AS avg_visits, language FROM ({MAIN_PROJECT_PAGE_TOTALS_SQL})
GROUP BY language ORDER BY avg_visits DESC, language
"""
LANGUAGE_SUMMARY_SQL = f"""
SELECT language, CAST(sum(n_records) AS BIGINT) AS n_records, CAST(count(*) AS BIGINT) AS n_titles,
       CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(visits) AS DOUBLE) / count(*) AS avg_visits
FROM ({PAGE_TOTALS_SQL}) GROUP BY language
"""
PROJECT_POPULARITY_SQL = f"""
SELECT language, project, CAST(count(DISTINCT title) AS BIGINT) AS n_titles, CAST(sum(visits) AS BIGINT) AS visits
FROM (SELECT *, CASE WHEN strpos(code, '.') > 0 THEN lower(substr(code, strpos(code, '.') + 1)) ELSE '' END
             AS project
      FROM ({CLEANED_PAGEVIEWS_SQL}))
GROUP BY language, project
"""
TOP_PAGES_PER_LANGUAGE_SQL = f"""
SELECT language, CAST(rank AS INTEGER) AS rank, title, visits
FROM (SELECT *, row_number() OVER (PARTITION BY language ORDER BY visits DESC, title) AS rank
      FROM ({PAGE_TOTALS_SQL}))
WHERE rank <= 10
"""
PAGEVIEW_LINE_STATUS_SQL = f"""
SELECT file_name, line_no, received_at,
       CASE WHEN len(f) < 4 THEN 'short' WHEN contains(f[1], '\\.') THEN 'excluded'
            WHEN {_VISITS_INT} IS NULL THEN 'bad_visits' ELSE 'ok' END AS status
FROM (SELECT *, {_FIELDS} AS f FROM pageview_lines)
"""
FIRST_ARRIVALS_SQL = """
SELECT file_name, line_no, file_hour, received_at, line
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at) AS arrival
      FROM pageview_lines)
WHERE arrival = 1
"""
_FIRST_PARSED = _parsed_sql(f"({FIRST_ARRIVALS_SQL})")
HOURLY_PAGE_TOTALS_SQL = f"""
SELECT file_hour, language, title, CAST(count(*) AS BIGINT) AS n_records, CAST(sum(visits) AS BIGINT) AS visits
FROM ({_FIRST_PARSED}) WHERE file_hour IS NOT NULL AND NOT {_EXCLUDED}
GROUP BY file_hour, language, title
"""
HOURLY_LANGUAGE_VISITS_SQL = f"""
SELECT file_hour, language, CAST(sum(n_records) AS BIGINT) AS n_records, CAST(count(*) AS BIGINT) AS n_titles,
       CAST(sum(visits) AS BIGINT) AS visits
FROM ({HOURLY_PAGE_TOTALS_SQL}) GROUP BY file_hour, language
"""
FIRST_ARRIVAL_PAGE_TOTALS_SQL = _totals_sql(f"SELECT * FROM ({_FIRST_PARSED}) WHERE NOT {_EXCLUDED}")
ON_TIME_HOURLY_PAGE_TOTALS_SQL = f"""
SELECT file_hour, language, title, CAST(count(*) AS BIGINT) AS n_records, CAST(sum(visits) AS BIGINT) AS visits
FROM ({_FIRST_PARSED})
WHERE file_hour IS NOT NULL AND received_at <= file_hour + INTERVAL 25 HOURS AND NOT {_EXCLUDED}
GROUP BY file_hour, language, title
"""

HOURLY_LANGUAGE_RANKING_SQL = f"""
SELECT file_hour,
       CAST(row_number() OVER (PARTITION BY file_hour ORDER BY visits / n_titles DESC, language) AS INTEGER) AS rank,
       language, visits / n_titles AS avg_visits, n_titles
FROM ({HOURLY_LANGUAGE_VISITS_SQL})
"""

LANGUAGE_VISIT_SHARE_SQL = f"""
SELECT language, n_titles, visits,
       n_titles / nullif(sum(n_titles) OVER (), 0) AS title_share,
       visits / nullif(sum(visits) OVER (), 0) AS visit_share
FROM (SELECT language, CAST(count(*) AS BIGINT) AS n_titles, CAST(sum(visits) AS BIGINT) AS visits
      FROM ({PAGE_TOTALS_SQL}) GROUP BY language)
"""

HOURLY_TOP_PAGES_SQL = f"""
SELECT file_hour, language, CAST(rank AS INTEGER) AS rank, title, visits
FROM (SELECT *, row_number() OVER (PARTITION BY file_hour, language ORDER BY visits DESC, title) AS rank
      FROM ({HOURLY_PAGE_TOTALS_SQL}))
WHERE rank <= 10
"""

PROJECT_VISIT_SHARE_SQL = f"""
SELECT language, project, visits, visits / nullif(sum(visits) OVER (PARTITION BY language), 0) AS visit_share
FROM ({PROJECT_POPULARITY_SQL})
"""

HOURLY_VISIT_TREND_SQL = f"""
WITH v AS ({HOURLY_LANGUAGE_VISITS_SQL})
SELECT v.file_hour, v.language, v.visits, v.visits - b.visits AS change
FROM v LEFT JOIN v b ON b.language = v.language AND b.file_hour + INTERVAL 1 HOUR = v.file_hour
"""
TRENDING_PAGES_SQL = f"""
WITH v AS (SELECT CAST(file_hour AS DATE) AS day, language, title, CAST(sum(visits) AS BIGINT) AS visits
           FROM ({HOURLY_PAGE_TOTALS_SQL}) GROUP BY ALL),
rises AS (
  SELECT v.*, v.visits - coalesce(b.visits, 0) AS rise
  FROM v LEFT JOIN v b ON b.language = v.language AND b.title = v.title AND b.day + 1 = v.day
  WHERE EXISTS (SELECT 1 FROM v p WHERE p.language = v.language AND p.day + 1 = v.day))
SELECT day, language, CAST(rank AS INTEGER) AS rank, title, visits, rise
FROM (SELECT *, row_number() OVER (PARTITION BY day, language ORDER BY rise DESC, title) AS rank FROM rises WHERE rise > 0)
WHERE rank <= 10
"""
CELLS_WITH_PAGE_VISITS_SQL = f"""
WITH totals AS (SELECT date_trunc('hour', file_hour) AS h, language, title, sum(n_records) AS n_records, sum(visits) AS visits
                FROM ({HOURLY_PAGE_TOTALS_SQL}) GROUP BY ALL),
loaded AS (
  SELECT concat(language, ' ', title) AS row_key, 'stats' AS family, unnest(['n_records', 'visits']) AS qualifier,
         epoch_ms(h) AS version, unnest([CAST(n_records AS VARCHAR), CAST(visits AS VARCHAR)]) AS value
  FROM totals)
SELECT row_key, family, qualifier, version, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.row_key = c.row_key AND l.family = c.family
                  AND l.qualifier = c.qualifier AND l.version = c.version)
UNION ALL SELECT * FROM loaded
"""
MISSING_LOG_FILES_SQL = """
WITH rows AS (SELECT string_split(file_name, '.') AS parts, date_trunc('hour', file_hour) AS h FROM pageview_lines
              WHERE file_hour IS NOT NULL),
delivered AS (SELECT DISTINCT parts[-2] AS host, h FROM rows WHERE len(parts) > 2),
expected AS (SELECT host, unnest(generate_series((SELECT min(h) FROM delivered), (SELECT max(h) FROM delivered), INTERVAL 1 HOUR)) AS h
             FROM (SELECT DISTINCT host FROM delivered)),
missing AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY h) AS n FROM (SELECT * FROM expected EXCEPT SELECT * FROM delivered))
SELECT host, min(h)::TIMESTAMP AS gap_start, max(h)::TIMESTAMP AS gap_end, CAST(count(*) AS BIGINT) AS n_hours
FROM missing GROUP BY host, h - n * INTERVAL 1 HOUR
"""
LATE_VISIT_CORRECTIONS_SQL = f"""
SELECT CAST(file_hour AS DATE) AS day, language,
       CAST(coalesce(sum(visits) FILTER (received_at < published), 0) AS BIGINT) AS published_visits,
       CAST(sum(visits) AS BIGINT) AS corrected_visits, count(*) FILTER (received_at >= published) AS n_late
FROM (SELECT *, CAST(file_hour AS DATE) + INTERVAL 30 HOUR AS published FROM ({_FIRST_PARSED})
      WHERE file_hour IS NOT NULL AND NOT {_EXCLUDED})
GROUP BY ALL HAVING n_late > 0
"""
VISIT_FORECAST_SQL = f"""
WITH seen AS (SELECT date_trunc('hour', file_hour) AS h, language, sum(visits) AS visits FROM ({HOURLY_LANGUAGE_VISITS_SQL}) GROUP BY ALL),
span AS (SELECT max(h) - INTERVAL 23 HOUR AS test, min(h) AS first FROM seen),
days AS (SELECT test, test AS start FROM span UNION ALL SELECT test, test + INTERVAL 24 HOUR FROM span),
known AS (
  SELECT language, h, coalesce(visits, 0) AS visits
  FROM (SELECT DISTINCT language FROM seen, span WHERE h < test)
  CROSS JOIN (SELECT unnest(generate_series(greatest(least(first, test - INTERVAL 24 HOUR), test - INTERVAL 28 DAY),
                                             test + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS h FROM span)
  LEFT JOIN seen USING (language, h)),
wanted AS (SELECT start, start + to_hours(i) AS file_hour FROM days, range(24) AS r(i))
SELECT file_hour, k.language, CAST(max(v.visits) AS BIGINT) AS visits, median(greatest(k.visits, 0)) AS forecast
FROM wanted JOIN known k ON k.h < start AND (abs(hour(k.h) - hour(file_hour)) <= 2 OR abs(hour(k.h) - hour(file_hour)) >= 22)
LEFT JOIN known v ON v.language = k.language AND v.h = file_hour
GROUP BY file_hour, k.language
"""
