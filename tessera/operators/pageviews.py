"""Page-view log reports.

A raw log line reads ``code title visits bytes``: ``code`` is
``language[.project]``, the title is kept verbatim (no case folding or URL
decoding) and ``visits`` is a signed 32-bit count. A line is usable when it has
at least four whitespace-separated fields after trailing whitespace is
removed; later fields are ignored and a count that does not parse becomes 0.

By default only codes holding a literal backslash followed by a dot are
excluded, so project codes such as ``en.b`` merge into their language; the
``main_only`` variants keep only codes without any dot.

Pages are ``(language, title)`` compared exactly. The per-language reports
are computed from page totals, which Spark aggregates with a map-side partial
aggregation: a page that holds a large share of all lines (a main page) adds
one row per map task to the shuffle, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import field, parse_int32, parse_int32_or_zero, whitespace_fields

PAGE_KEY = ("language", "title")
LINE_KEY = ("file_name", "line_no")

# Literal text that marks an excluded project code: a backslash followed by a dot.
EXCLUDED_CODE_MARK = "\\."

STATUS_OK = "ok"
STATUS_SHORT = "short"
STATUS_EXCLUDED = "excluded"
STATUS_BAD_VISITS = "bad_visits"


def _language(code):
    return F.lower(F.substring_index(code, ".", 1))


def parse_pageviews(lines: DataFrame, line_col: str = "line", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of usable log lines: the ``keep`` columns, then code, language, title, visits.

    Lines with fewer than four fields are dropped; every other input row gives
    exactly one output row, repeats included. No project filter is applied.
    """
    # The split is wrapped in a zero-or-one element array and exploded, so it
    # runs once per line: a plain filter on its size would be pushed below the
    # projection and split every line again.
    usable = F.filter(F.array(whitespace_fields(line_col)), lambda f: F.size(f) >= 4)
    fields = lines.select(*keep, F.explode(usable).alias("f"))
    return fields.select(
        *keep,
        field(F.col("f"), 0).alias("code"),
        _language(field(F.col("f"), 0)).alias("language"),
        field(F.col("f"), 1).alias("title"),
        parse_int32_or_zero(field(F.col("f"), 2)).alias("visits"),
    )


def filter_projects(parsed: DataFrame, main_only: bool = False) -> DataFrame:
    """Drop excluded project codes.

    Default: drop codes holding a literal backslash-dot (case-sensitive, not a
    pattern). ``main_only``: drop every code that contains a dot, keeping only
    main projects such as ``en``, ``EN`` or ``zh-yue``.
    """
    if main_only:
        return parsed.where(~F.col("code").contains("."))
    return parsed.where(~F.col("code").contains(EXCLUDED_CODE_MARK))


def clean_pageviews(lines: DataFrame, line_col: str = "line", main_only: bool = False,
                    keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse and filter log lines in one narrow step."""
    return filter_projects(parse_pageviews(lines, line_col, keep=keep), main_only=main_only)


def page_totals(pageviews: DataFrame) -> DataFrame:
    """Record count and 64-bit visit sum per page: ``(language, title, n_records, visits)``."""
    return pageviews.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("visits").cast("long").alias("visits"),
    )


def titles_per_language(totals: DataFrame) -> DataFrame:
    """Distinct titles per language, counted as page-total rows: ``(language, n_titles)``."""
    return totals.groupBy("language").agg(F.count(F.lit(1)).alias("n_titles"))


def avg_visits_per_language(totals: DataFrame) -> DataFrame:
    """Total visits divided by distinct titles, per language: ``(language, avg_visits)``.

    Pages with zero or negative visits count as titles.
    """
    return totals.groupBy("language").agg(F.avg("visits").cast("double").alias("avg_visits"))


def language_popularity(totals: DataFrame) -> DataFrame:
    """``(n_titles, language)``, most titles first, then language in code-point order."""
    return (
        titles_per_language(totals)
        .select("n_titles", "language")
        .orderBy(F.desc("n_titles"), F.asc("language"))
    )


def language_average_ranking(totals: DataFrame) -> DataFrame:
    """``(avg_visits, language)``, highest exact mean first, then language ascending."""
    return (
        avg_visits_per_language(totals)
        .select("avg_visits", "language")
        .orderBy(F.desc("avg_visits"), F.asc("language"))
    )


def language_summary(totals: DataFrame) -> DataFrame:
    """Both reports and their inputs in one row per language, from one set of page totals."""
    return totals.groupBy("language").agg(
        F.sum("n_records").cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("n_titles"),
        F.sum("visits").cast("long").alias("visits"),
        (F.sum("visits") / F.count(F.lit(1))).cast("double").alias("avg_visits"),
    )


def language_visit_share(totals: DataFrame) -> DataFrame:
    """Each language's share of all distinct titles and of all visits.

    Returns ``(language, n_titles, visits, title_share, visit_share)``. The
    grand totals are scalar subqueries over the per-language rows: each is
    exactly one value, computed once and shared with every row, and the
    subqueries read the same per-language shuffle as the main query, which
    Spark reuses. A share is null when its grand total is 0.
    """
    per_language = totals.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.sum("visits").cast("long").alias("visits"),
    )
    all_titles = per_language.agg(F.sum("n_titles").cast("double")).scalar()
    all_visits = per_language.agg(F.sum("visits").cast("double")).scalar()
    return per_language.select(
        "language",
        "n_titles",
        "visits",
        F.try_divide(F.col("n_titles").cast("double"), all_titles).alias("title_share"),
        F.try_divide(F.col("visits").cast("double"), all_visits).alias("visit_share"),
    )


def project_of(code) -> F.Column:
    """The part of a code after its first dot, lower-cased; empty without a dot."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(
        F.instr(code, ".") > 0, F.lower(F.substring(code, F.instr(code, ".") + 1, 1 << 30))
    ).otherwise(F.lit(""))


def project_popularity(pageviews: DataFrame) -> DataFrame:
    """Distinct titles and visits per (language, project): ``(language, project, n_titles, visits)``."""
    per_title = (
        pageviews.select("language", project_of("code").alias("project"), "title", "visits")
        .groupBy("language", "project", "title")
        .agg(F.sum("visits").alias("visits"))
    )
    return per_title.groupBy("language", "project").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.sum("visits").cast("long").alias("visits"),
    )


def project_visit_share(projects: DataFrame) -> DataFrame:
    """Each project's share of its language's visits, from :func:`project_popularity`.

    Returns ``(language, project, visits, visit_share)``; the share is null
    when the language's visits sum to 0. The window holds one row per project
    of a language.
    """
    language_visits = F.sum("visits").over(Window.partitionBy("language"))
    return projects.select(
        "language",
        "project",
        "visits",
        F.try_divide(F.col("visits").cast("double"), language_visits.cast("double")).alias("visit_share"),
    )


def top_pages_per_language(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited pages of each language: ``(language, rank, title, visits)``.

    Ties on visits are broken by title. Spark plans a partial group limit
    before the shuffle, so each map task sends at most ``k`` rows per
    language even when one language holds most pages.
    """
    w = Window.partitionBy("language").orderBy(F.desc("visits"), F.asc("title"))
    return (
        totals.select("language", "title", "visits", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("language", F.col("rank").cast("int").alias("rank"), "title", "visits")
    )


def approx_titles_per_language(pageviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per language with a HyperLogLog++ sketch: ``(language, n_titles_approx)``.

    Works on the parsed rows directly, so it needs a single shuffle of small
    per-task sketches rather than the page-totals shuffle. ``rsd`` is the
    relative standard deviation of the estimate.
    """
    return pageviews.groupBy("language").agg(
        F.greatest(F.approx_count_distinct("title", rsd=rsd), F.lit(1)).cast("long").alias("n_titles_approx")
    )


def approx_visit_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per language: page count and approximate median and 99th percentile of page visits.

    ``percentile_approx`` returns a value of the data whose rank error is at
    most ``1/accuracy`` of the group size.
    """
    return totals.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.percentile_approx("visits", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("visits", 0.99, accuracy).cast("long").alias("p99"),
    )


def validate_pageview_lines(lines: DataFrame, line_col: str = "line",
                            keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Status of every raw line: ``short``, ``excluded``, ``bad_visits`` or ``ok``.

    Rows with ``ok`` or ``bad_visits`` are exactly those the page totals count
    (a bad count adds 0 visits there).
    """
    f = whitespace_fields(line_col)
    with_fields = lines.select(*keep, f.alias("f"))
    code = field(F.col("f"), 0)
    status = (
        F.when(F.size("f") < 4, F.lit(STATUS_SHORT))
        .when(code.contains(EXCLUDED_CODE_MARK), F.lit(STATUS_EXCLUDED))
        .when(parse_int32(field(F.col("f"), 2)).isNull(), F.lit(STATUS_BAD_VISITS))
        .otherwise(F.lit(STATUS_OK))
    )
    return with_fields.select(*keep, status.alias("status"))


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Each log line ``(file_name, line_no)`` once, as its earliest-received copy.

    Redelivered files and repeated rows collapse to one row. Rows equal in
    file name, line number and arrival time are copies, so any of them may be
    kept. Running this twice gives the same rows.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(F.asc("received_at"))
    return lines.withColumn("_arrival", F.row_number().over(w)).where(F.col("_arrival") == 1).drop("_arrival")


def hourly_page_totals(first: DataFrame, line_col: str = "line") -> DataFrame:
    """Per (file_hour, language, title): kept lines and their 64-bit visit sum.

    ``first`` holds one row per log line (see :func:`first_arrivals`); lines
    whose file carries no hour are left out.
    """
    parsed = clean_pageviews(first.where(F.col("file_hour").isNotNull()), line_col, keep=["file_hour"])
    return parsed.groupBy("file_hour", *PAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("visits").cast("long").alias("visits"),
    )


def hourly_language_visits(hourly_totals: DataFrame) -> DataFrame:
    """Per (file_hour, language): lines, distinct titles and visits, from hourly page totals."""
    return hourly_totals.groupBy("file_hour", "language").agg(
        F.sum("n_records").cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("n_titles"),
        F.sum("visits").cast("long").alias("visits"),
    )


def hourly_top_pages(hourly_totals: DataFrame, k: int = 10) -> DataFrame:
    """Per hour and language, the ``k`` most visited pages: ``(file_hour, language, rank, title, visits)``.

    Takes :func:`hourly_page_totals`; ties on visits are broken by title.
    Spark keeps at most ``k`` pages per hour and language on each map task
    before the shuffle.
    """
    w = Window.partitionBy("file_hour", "language").orderBy(F.desc("visits"), F.asc("title"))
    return (
        hourly_totals.select("file_hour", "language", "title", "visits", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("file_hour", "language", F.col("rank").cast("int").alias("rank"), "title", "visits")
    )


def hourly_language_ranking(hourly_visits: DataFrame) -> DataFrame:
    """Per hour, languages ranked by mean visits per distinct title, highest first.

    Takes :func:`hourly_language_visits` and returns ``(file_hour, rank,
    language, avg_visits, n_titles)``; ties on the mean are broken by
    language. Each hour's window holds one row per language of that hour.
    """
    avg = F.col("visits") / F.col("n_titles")
    w = Window.partitionBy("file_hour").orderBy(avg.desc(), F.col("language").asc())
    return hourly_visits.select(
        "file_hour",
        F.row_number().over(w).cast("int").alias("rank"),
        "language",
        avg.alias("avg_visits"),
        "n_titles",
    )


def hourly_visit_trend(hourly_visits: DataFrame) -> DataFrame:
    """Visits per hour and language with their change from the hour before: ``(file_hour, language, visits, change)``.

    Takes :func:`hourly_language_visits`. The change compares with exactly one
    hour earlier, so it is null after a gap. Each row is also sent to the hour
    after its own, where it meets that hour's row.
    """
    visits = F.col("visits")
    both = F.array(
        F.struct("file_hour", visits.alias("visits"), F.lit(None).cast("long").alias("before")),
        F.struct((F.col("file_hour") + F.expr("INTERVAL 1 HOUR")).alias("file_hour"),
                 F.lit(None).cast("long").alias("visits"), visits.alias("before")),
    )
    return (
        hourly_visits.select("language", F.inline(both))
        .groupBy("file_hour", "language")
        .agg(F.max("visits").alias("visits"), F.max("before").alias("before"))
        .where(F.col("visits").isNotNull())
        .select("file_hour", "language", "visits", (F.col("visits") - F.col("before")).alias("change"))
    )


def daily_page_visits(first: DataFrame, line_col: str = "line") -> DataFrame:
    """Visits per day and page: ``(day, language, title, visits)``.

    ``first`` holds one row per log line (see :func:`first_arrivals`); lines
    whose file carries no hour are left out.
    """
    dated = first.where(F.col("file_hour").isNotNull()).withColumn("day", F.to_date("file_hour"))
    return clean_pageviews(dated, line_col, keep=["day"]).groupBy("day", *PAGE_KEY).agg(
        F.sum("visits").cast("long").alias("visits"))


def trending_pages(daily_visits: DataFrame, k: int = 10) -> DataFrame:
    """Per day and language, the ``k`` pages whose visits rose most over the calendar day before.

    Takes :func:`daily_page_visits` and returns ``(day, language, rank, title,
    visits, rise)``; ties are broken by title. A page new to its language rises
    from 0, but a day is only reported when the language had lines the day
    before, so that the first day after a gap does not list every page. Each row
    is also sent to the next day, where it meets that day's row, and Spark keeps
    at most ``k`` pages per day and language on each map task before ranking.
    """
    visits = F.col("visits")
    both = F.array(
        F.struct("day", visits.alias("visits"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(None).cast("long").alias("visits"), visits.alias("before")),
    )
    reported = daily_visits.select(F.date_add("day", 1).alias("day"), "language").distinct()
    w = Window.partitionBy("day", "language").orderBy(F.desc("rise"), F.asc("title"))
    return (
        daily_visits.select(*PAGE_KEY, F.inline(both))
        .groupBy("day", *PAGE_KEY)
        .agg(F.sum("visits").alias("visits"), F.sum("before").alias("before"))
        .select("day", *PAGE_KEY, "visits", (F.col("visits") - F.col("before")).alias("rise"))
        .where(F.col("rise") > 0)
        .join(reported, on=["day", "language"], how="left_semi")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "language", F.col("rank").cast("int").alias("rank"), "title", "visits", "rise")
    )


def _hour_number(hour_col: str = "file_hour") -> F.Column:
    """Full hours since 1970."""
    return F.datediff(hour_col, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(hour_col)


def _hour_time(number: F.Column) -> F.Column:
    """The time at which an hour numbered by :func:`_hour_number` begins."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=number.cast("int"))


def page_visit_cells(first: DataFrame, line_col: str = "line") -> DataFrame:
    """Hourly page totals as puts to a cell table, so that a page's history can be read by its key.

    A page's row key is ``language title``. Its columns ``stats:n_records`` and
    ``stats:visits`` hold the kept lines and their visits as decimal text, with
    the hour in milliseconds since 1970 as their version. ``first`` holds one row
    per log line; lines whose file carries no hour are left out.
    """
    timed = first.where(F.col("file_hour").isNotNull()).withColumn("version", _hour_number() * 3_600_000)
    totals = clean_pageviews(timed, line_col, keep=["version"]).groupBy("version", *PAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("visits").cast("long").alias("visits"))
    counts = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                       for c in ("n_records", "visits")])
    return totals.select(F.concat_ws(" ", *PAGE_KEY).alias("row_key"), F.lit("stats").alias("family"), "version",
                         F.inline(counts)).select("row_key", "family", "qualifier", "version", "value")


def missing_hours(lines: DataFrame) -> DataFrame:
    """Unbroken runs of hours for which a log host delivered no file: ``(host, gap_start, gap_end, n_hours)``.

    Every host is expected to deliver each hour from the first to the last one
    seen. A file's host is the part of its name between the last two dots; files
    without host or hour are left out. Only the hours delivered are ever sorted,
    one row per host and hour: a gap lies between two neighbours of them, or
    before the first or after the last.
    """
    parts = F.split("file_name", r"\.")
    delivered = (lines.where(F.col("file_hour").isNotNull() & (F.size(parts) > 2))
                 .select(F.element_at(parts, -2).alias("host"), _hour_number().alias("hour")).distinct())
    span = delivered.agg(F.struct(F.min("hour").alias("first"), F.max("hour").alias("last"))).scalar()
    by_hour = Window.partitionBy("host").orderBy("hour")
    after = F.struct((F.col("hour") + 1).alias("start"), (F.coalesce(F.lead("hour").over(by_hour), F.col("span.last") + 1) - 1).alias("end"))
    before = F.when(F.lag("hour").over(by_hour).isNull(), F.struct(F.col("span.first").alias("start"), (F.col("hour") - 1).alias("end")))
    return (delivered.withColumn("span", span).select("host", F.array(before, after).alias("gaps"))
            .select("host", F.explode("gaps").alias("gap"))
            .where(F.col("gap.start") <= F.col("gap.end"))
            .select("host", _hour_time(F.col("gap.start")).alias("gap_start"), _hour_time(F.col("gap.end")).alias("gap_end"),
                    (F.col("gap.end") - F.col("gap.start") + 1).alias("n_hours")))


def daily_visits_by_arrival(first: DataFrame, line_col: str = "line", hours_open: int = 6) -> DataFrame:
    """Per day and language, visits as published and as known since: ``(day, language, published_visits,
    corrected_visits, n_in_time, n_late)``.

    A day's report is published ``hours_open`` hours after the day ends; lines
    that arrive later are late. ``first`` holds one row per log line.
    """
    day = F.to_date("file_hour")
    published = F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours_open))
    dated = (first.where(F.col("file_hour").isNotNull())
             .withColumn("late", F.coalesce(F.col("received_at") >= published, F.lit(False))).withColumn("day", day))
    return clean_pageviews(dated, line_col, keep=["day", "late"]).groupBy("day", "language").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("visits"))), F.lit(0)).cast("long").alias("published_visits"),
        F.sum("visits").cast("long").alias("corrected_visits"),
        F.count_if(~F.col("late")).alias("n_in_time"), F.count_if("late").alias("n_late"))


def visit_forecast(hourly_visits: DataFrame, weeks: int = 4, near: int = 2) -> DataFrame:
    """Forecast visits of the last known day and of the day after it: ``(file_hour, language, visits, day_before, forecast)``.

    Takes :func:`hourly_language_visits`. The last known day is the 24 hours that
    end with the newest hour; its forecasts learn from earlier hours only, so
    ``visits`` shows how well they did. ``day_before`` is what the language had 24
    hours earlier. Languages first seen on the last day are left out, and an hour
    without lines counts as 0 visits.

    A forecast is the median over the past ``weeks`` of all hours at most ``near``
    hours away in the day, so single odd hours don't move it. The work grows with
    languages times hours of those weeks, whatever the size of the logs.
    """
    seen = hourly_visits.groupBy(_hour_number().alias("hour"), "language").agg(F.sum("visits").alias("visits"))
    span = seen.agg(F.struct(F.min("hour").alias("first"), F.max("hour").alias("last"))).scalar()
    test, following = F.col("span.last") - 23, F.col("span.last") + 1
    begin = F.greatest(F.least("span.first", test - 24), test - weeks * 7 * 24)
    languages = seen.withColumn("span", span).where(F.col("hour") < test).select("language", "span").distinct()
    known = (languages.select("language", "span", F.explode(F.sequence(begin, F.col("span.last"))).alias("hour"))
             .join(seen, on=["language", "hour"], how="left").withColumn("visits", F.coalesce("visits", F.lit(0))))

    day = F.explode(F.array_compact(F.array(F.when(F.col("hour") < test, test), following)))
    away = F.explode(F.sequence(F.lit(-near), F.lit(near)))
    forecasts = (known.withColumn("start", day).withColumn("away", away)
                 .groupBy("language", (F.col("start") + F.pmod(F.col("hour") + F.col("away") - F.col("start"), F.lit(24))).alias("hour"))
                 .agg(F.median(F.greatest("visits", F.lit(0))).alias("forecast")))
    visits = known.select("language", "hour", "visits")
    before = visits.select("language", (F.col("hour") + 24).alias("hour"), F.col("visits").alias("day_before"))
    return (forecasts.join(visits, on=["language", "hour"], how="left").join(before, on=["language", "hour"], how="left")
            .select(_hour_time(F.col("hour")).alias("file_hour"), "language", "visits", "day_before", "forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: summed error of :func:`visit_forecast` on the last known day, and that of repeating the day before.

    An error is the distance between the logarithms of one plus the visits, so a
    small language counts as much as a large one.
    """
    size = lambda visits: F.log1p(F.greatest(F.col(visits), F.lit(0)).cast("double"))
    error = lambda guess: F.coalesce(F.sum(F.abs(size("visits") - size(guess))), F.lit(0.0))
    return forecasts.where(F.col("visits").isNotNull()).agg(
        error("forecast").alias("forecast_error"), error("day_before").alias("day_before_error"))
