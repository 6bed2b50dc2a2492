"""Personnel records: de-duplication of near-identical people and salary distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import normalize_text, strip_chars
from lakeworks.operators.aggregates import box_stats, quantile_pairs
from lakeworks.operators.checks import check_results
from lakeworks.session import load_table, run_folder
from lakeworks.sources import files

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("ssn", T.StringType()),
    ]
)


def person_key(df: DataFrame) -> list:
    """Columns that identify a person: names ignoring case, ssn ignoring hyphens, and the rest."""
    return [
        normalize_text("first_name").alias("_k_first"),
        normalize_text("middle_name").alias("_k_middle"),
        normalize_text("last_name").alias("_k_last"),
        strip_chars("ssn", "-").alias("_k_ssn"),
        F.col("gender").alias("_k_gender"),
        F.col("birth_date").alias("_k_birth"),
        F.col("salary").alias("_k_salary"),
    ]


def dedupe_people(people: DataFrame) -> DataFrame:
    """One row per person, unchanged from the input (original case and ssn format).

    Grouping treats nulls as equal. The survivor is the least of the person's rows, so reruns
    keep the same one; partial aggregation shrinks repeated people before the shuffle."""
    keyed = people.select(*person_key(people), F.struct(*[F.col(c) for c in people.columns]).alias("_row"))
    keys = [c for c in keyed.columns if c.startswith("_k_")]
    picked = keyed.groupBy(*keys).agg(F.min("_row").alias("_row"))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in people.columns])


#: Stands for a missing value in the text file, where an empty text is another thing.
NO_VALUE = "\\N"


def write_people_text(people: DataFrame, path: str) -> None:
    """The personnel file as colon-separated text with a header."""
    files.write_delimited(people, path, sep=":", null_value=NO_VALUE)


def read_people_text(spark: SparkSession, path: str) -> DataFrame:
    """Colon-separated personnel text with a header and the declared column types."""
    return files.read_delimited(spark, path, schema=PEOPLE_SCHEMA, sep=":", null_value=NO_VALUE)


def people_dedupe(spark: SparkSession, folder: str, expected_rows: int | None = None, output_files: int = 8) -> DataFrame:
    """Read the personnel file as colon-separated text, remove duplicate people, write the result
    as Parquet in exactly ``output_files`` files and, when given, check the row count."""
    base = run_folder(spark, "people")
    write_people_text(load_table(spark, folder, "people"), f"{base}/text")
    unique = dedupe_people(read_people_text(spark, f"{base}/text"))
    unique.repartition(output_files).write.mode("errorifexists").parquet(f"{base}/people")
    result = spark.read.schema(PEOPLE_SCHEMA).parquet(f"{base}/people")
    if expected_rows is not None:
        report = check_results(result, {"row_count": F.count(F.lit(1))}, {"row_count": expected_rows})
        if report.filter(~F.col("passed")).limit(1).count():
            raise ValueError(f"people_dedupe: expected {expected_rows} rows")
    return result


def salary_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Salary extremes and quartiles per gender (linear interpolation), null gender its own group."""
    stats = box_stats(load_table(spark, folder, "people"), "salary", ["gender"])
    return stats.select(
        "gender", "n", F.col("min").cast("int").alias("min"), "q1", "median", "q3", F.col("max").cast("int").alias("max")
    )


QQ_PROBS = [i / 100.0 for i in range(1, 100)]


def salary_quantile_pairs(spark: SparkSession, folder: str, a: str = "F", b: str = "M") -> DataFrame:
    """Salary percentiles 1..99 of two genders side by side, for a quantile-quantile plot."""
    return quantile_pairs(load_table(spark, folder, "people"), "salary", "gender", a, b, QQ_PROBS)


# Reference SQL (DuckDB dialect) for tests of the jobs above.

PEOPLE_DEDUPE_COUNT_SQL = """
SELECT COUNT(*) FROM (SELECT DISTINCT lower(first_name), lower(middle_name), lower(last_name),
  replace(ssn, '-', ''), gender, birth_date, salary FROM people)
"""

SALARY_BOX_STATS_SQL = """
SELECT gender, COUNT(*) AS n, MIN(salary) AS min,
  quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.5) AS median,
  quantile_cont(salary, 0.75) AS q3, MAX(salary) AS max
FROM people GROUP BY gender
"""

_QQ_LIST = "[" + ", ".join(f"{i / 100.0}" for i in range(1, 100)) + "]"

SALARY_QUANTILE_PAIRS_SQL = f"""
WITH a AS (SELECT quantile_cont(salary, {_QQ_LIST}) AS q FROM people WHERE gender = 'F'),
b AS (SELECT quantile_cont(salary, {_QQ_LIST}) AS q FROM people WHERE gender = 'M')
SELECT i / 100.0 AS p, a.q[i] AS a_value, b.q[i] AS b_value FROM range(1, 100) t(i), a, b
"""
