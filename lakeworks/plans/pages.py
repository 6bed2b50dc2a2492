"""Hourly page request counts: top articles, title-pattern traffic, distinct titles, per-project
summaries, request histograms and filtered slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.numbers import format_metric, round_even, safe_ratio
from lakeworks.operators.aggregates import histogram
from lakeworks.operators.relational import top_k
from lakeworks.session import load_table

# Titles left out of the top list: the main page and the placeholder for unknown titles.
EXCLUDED_TITLES = ("Main_Page", "-")
SPECIAL_PREFIX = "Special:"


def top_requested(pages: DataFrame, project: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` articles of a project with most requests summed over all hourly rows, leaving out
    the main page, '-' and special pages; ties go to the smaller title (binary order)."""
    rows = pages.filter(
        (F.col("project") == F.lit(project))
        & ~F.col("article").isin(*EXCLUDED_TITLES)
        & ~F.col("article").startswith(SPECIAL_PREFIX)
    )
    totals = rows.groupBy("article").agg(F.sum("requests").cast("long").alias("requests"))
    ranked = top_k(totals, [F.col("requests").desc(), F.col("article").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "article", "requests")


def top_articles(spark: SparkSession, folder: str, project: str = "en", k: int = 10) -> DataFrame:
    """Most requested articles of one project, without the main page, '-' and special pages."""
    return top_requested(load_table(spark, folder, "page_counts"), project, k)


def name_traffic(pages: DataFrame, project: str, suffix: str, prefix: str) -> DataFrame:
    """Rows and total requests of a project's titles ending with ``suffix`` and, separately,
    starting with ``prefix``; literal, case-sensitive text. One pass over the rows."""
    rows = pages.filter(F.col("project") == F.lit(project))
    ends = F.col("article").endswith(F.lit(suffix))
    starts = F.col("article").startswith(F.lit(prefix))
    agg = rows.agg(
        F.count_if(ends).alias("suffix_rows"),
        F.coalesce(F.sum(F.when(ends, F.col("requests"))), F.lit(0)).cast("long").alias("suffix_requests"),
        F.count_if(starts).alias("prefix_rows"),
        F.coalesce(F.sum(F.when(starts, F.col("requests"))), F.lit(0)).cast("long").alias("prefix_requests"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("suffix").alias("kind"), F.lit(suffix).alias("pattern"),
                         F.col("suffix_rows").alias("rows"), F.col("suffix_requests").alias("requests")),
                F.struct(F.lit("prefix").alias("kind"), F.lit(prefix).alias("pattern"),
                         F.col("prefix_rows").alias("rows"), F.col("prefix_requests").alias("requests")),
            )
        ).alias("r")
    ).select("r.kind", "r.pattern", F.col("r.rows").cast("long").alias("rows"), "r.requests")


def article_name_traffic(
    spark: SparkSession, folder: str, project: str = "en", suffix: str = "_Varnholt", prefix: str = "Elsbeth_"
) -> DataFrame:
    """Count rows and requests of one project's titles with a given suffix or prefix."""
    return name_traffic(load_table(spark, folder, "page_counts"), project, suffix, prefix)


def distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct article titles and rows per project (exact text comparison)."""
    pages = load_table(spark, folder, "page_counts")
    return pages.groupBy("project").agg(
        F.count_distinct("article").alias("articles"), F.count(F.lit(1)).alias("rows")
    )


ALL_PROJECTS = "*all*"


def traffic_summary(pages: DataFrame) -> DataFrame:
    """Per-project totals and spread of requests and bytes, plus one row over all projects.

    A rollup computes both levels in a single pass over the rows."""
    agg = pages.rollup("project").agg(
        F.grouping("project").alias("_all"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("requests").cast("long").alias("total_requests"),
        F.avg("requests").alias("avg_requests"),
        F.min("requests").alias("min_requests"),
        F.max("requests").alias("max_requests"),
        F.sum("bytes_served").cast("long").alias("total_bytes"),
    )
    return agg.select(
        F.when(F.col("_all") == 1, F.lit(ALL_PROJECTS)).otherwise(F.col("project")).alias("project"),
        "rows",
        "total_requests",
        "avg_requests",
        "min_requests",
        "max_requests",
        "total_bytes",
        format_metric("total_requests", 0).alias("total_requests_text"),
        round_even(safe_ratio("total_bytes", "total_requests"), 2).alias("bytes_per_request"),
    )


def project_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-project request and byte totals with a formatted total, and an all-projects row."""
    return traffic_summary(load_table(spark, folder, "page_counts"))


def request_histogram(spark: SparkSession, folder: str, project: str = "en", bins: int = 10) -> DataFrame:
    """Equal-width histogram of requests per row for one project, empty bins included."""
    pages = load_table(spark, folder, "page_counts").filter(F.col("project") == F.lit(project))
    return histogram(pages, "requests", bins)


def slice_pages(pages: DataFrame, projects: Sequence[str], lo: int, hi: int, pattern: str) -> DataFrame:
    """Rows of the given projects with requests in ``[lo, hi]`` and a title matching a regular
    expression, sorted by requests descending then title."""
    return pages.filter(
        F.col("project").isin(*projects) & F.col("requests").between(lo, hi) & F.col("article").rlike(pattern)
    ).orderBy(F.col("requests").desc(), F.col("article").asc())


def page_counts_slice(
    spark: SparkSession, folder: str, projects: Sequence[str] = ("de", "fr"), lo: int = 100, hi: int = 100000,
    pattern: str = "^Talk:",
) -> DataFrame:
    """Filter page counts by projects, an inclusive request range and a title pattern."""
    return slice_pages(load_table(spark, folder, "page_counts"), list(projects), lo, hi, pattern)


# Reference SQL (DuckDB dialect) for tests of the jobs above.

TOP_ARTICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, article) AS INTEGER) AS rank, article, requests
FROM (SELECT article, SUM(requests) AS requests FROM page_counts
      WHERE project = 'en' AND article NOT IN ('Main_Page', '-') AND NOT starts_with(article, 'Special:')
      GROUP BY article)
ORDER BY requests DESC, article LIMIT 10
"""

ARTICLE_NAME_TRAFFIC_SQL = """
SELECT 'suffix' AS kind, '_Varnholt' AS pattern, COUNT(*) AS rows, COALESCE(SUM(requests), 0) AS requests
FROM page_counts WHERE project = 'en' AND ends_with(article, '_Varnholt')
UNION ALL
SELECT 'prefix', 'Elsbeth_', COUNT(*), COALESCE(SUM(requests), 0)
FROM page_counts WHERE project = 'en' AND starts_with(article, 'Elsbeth_')
"""

DISTINCT_ARTICLES_SQL = """
SELECT project, COUNT(DISTINCT article) AS articles, COUNT(*) AS rows FROM page_counts GROUP BY project
"""

PROJECT_TRAFFIC_SUMMARY_SQL = """
WITH g AS (
  SELECT project, COUNT(*) AS rows, SUM(requests) AS total_requests, AVG(requests) AS avg_requests,
         MIN(requests) AS min_requests, MAX(requests) AS max_requests, SUM(bytes_served) AS total_bytes
  FROM page_counts GROUP BY project
  UNION ALL
  SELECT '*all*', COUNT(*), SUM(requests), AVG(requests), MIN(requests), MAX(requests), SUM(bytes_served)
  FROM page_counts
)
SELECT project, rows, total_requests, avg_requests, min_requests, max_requests, total_bytes,
       format('{:,}', total_requests) AS total_requests_text,
       round_even(CAST(total_bytes AS DOUBLE) / NULLIF(total_requests, 0), 2) AS bytes_per_request
FROM g
"""

REQUEST_HISTOGRAM_SQL = """
WITH r AS (SELECT CAST(requests AS DOUBLE) AS x FROM page_counts WHERE project = 'en'),
b AS (SELECT MIN(x) AS lo0, MAX(x) AS hi0, (MAX(x) - MIN(x)) / 10.0 AS width FROM r),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo0 + i * width AS lo, lo0 + (i + 1) * width AS hi, width, hi0
         FROM range(10) t(i), b)
SELECT bin, lo, hi,
  (SELECT COUNT(*) FROM r WHERE (bins.width = 0 AND bins.bin = 0)
      OR (bins.width > 0 AND r.x >= bins.lo AND (r.x < bins.hi OR (bins.bin = 9 AND r.x <= bins.hi0)))) AS count
FROM bins
"""

PAGE_COUNTS_SLICE_SQL = """
SELECT project, article, requests, bytes_served FROM page_counts
WHERE project IN ('de', 'fr') AND requests BETWEEN 100 AND 100000 AND regexp_matches(article, '^Talk:')
ORDER BY requests DESC, article
"""
