"""Social posts from a client feed: preparation and forwarding as events, per-minute sentiment,
running hashtag counts and language windows over the post stream."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions import messages as msg
from lakeworks.functions.text import polarity
from lakeworks.functions.time import format_time, parse_post_time
from lakeworks.plans.orders import to_envelopes
from lakeworks.session import load_table, run_folder, use_utc
from lakeworks.streaming import sinks
from lakeworks.streaming.sources import TABLE_BATCHES, stream_files, table_pattern
from lakeworks.tables import versioned as vt

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user_handle", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweeted", T.BooleanType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

DEFAULT_TAG = "lakeweek"
POSITIVE_ABOVE = 0.1


def keep_posts(posts: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """English posts that are not reposts and carry ``tag`` (ignoring case), with parsed time."""
    wanted = F.lower(F.lit(tag))
    has_tag = F.exists("hashtags", lambda h: F.lower(h) == wanted)
    kept = posts.filter((F.col("lang") == "en") & (F.col("retweeted") == F.lit(False)) & F.coalesce(has_tag, F.lit(False)))
    return kept.select("post_id", "created_at", parse_post_time("created_at").alias("ts"), "text")


def prepare_posts(posts: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """``keep_posts``, one row per post id (repeated deliveries are exact copies)."""
    return keep_posts(posts, tag).dropDuplicates(["post_id"])


def post_preparation(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Keep English, non-reposted posts with the tag, parse their time and forward them as
    message envelopes; return the prepared posts."""
    use_utc(spark)
    prepared = prepare_posts(load_table(spark, folder, "posts"), tag)
    bus = f"{run_folder(spark, 'post_events')}/events"
    to_envelopes(prepared).write.mode("errorifexists").parquet(bus)
    return prepared


def sentiment_trend(prepared: DataFrame, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Per-minute count, mean polarity and clearly positive posts (polarity above 0.1). Polarity
    is a stateless per-row expression; only the minute windows keep state."""
    scored = prepared.filter(F.col("ts").isNotNull()).select("ts", polarity("text", lexicon).alias("polarity"))
    w = F.window("ts", "1 minute")
    return scored.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.count_if(F.col("polarity") > POSITIVE_ABOVE).alias("positive_posts"),
    ).select(F.col("w.start").alias("window_start"), "posts", "avg_polarity", "positive_posts")


def with_minute_label(trend: DataFrame) -> DataFrame:
    return trend.select(
        "window_start", format_time("window_start", "MMM-dd HH:mm").alias("minute_label"), "posts", "avg_polarity",
        "positive_posts",
    )


def decode_prepared(envelopes: DataFrame) -> DataFrame:
    """Prepared posts decoded from message envelopes."""
    parsed = envelopes.select(F.from_json(msg.body_text("body"), PREPARED_SCHEMA).alias("p"))
    return parsed.select("p.*")


def post_sentiment_trend(spark: SparkSession, folder: str, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Read prepared posts as a stream of envelopes, score polarity per row, and keep the
    per-minute trend as a stored table replaced on every micro-batch."""
    use_utc(spark)
    base = run_folder(spark, "post_sentiment")
    prepared = prepare_posts(load_table(spark, folder, "posts"))
    to_envelopes(prepared).write.mode("errorifexists").parquet(f"{base}/events")
    stream = decode_prepared(stream_files(spark, f"{base}/events", "parquet", msg.ENVELOPE_SCHEMA, batches=TABLE_BATCHES))
    q = sinks.to_summary(sentiment_trend(stream, lexicon), f"{base}/trend", f"{base}/_checkpoint")
    sinks.run(q)
    return with_minute_label(vt.read_version(spark, f"{base}/trend"))


def post_stream(spark: SparkSession, folder: str, batches: int = TABLE_BATCHES) -> DataFrame:
    """The delivered posts as a stream with the declared schema."""
    return stream_files(spark, table_pattern(folder, "posts"), "parquet", POST_SCHEMA, batches=batches)


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Deliveries per lower-cased hashtag (each post counts once per distinct tag) and how many
    of them are in English."""
    tags = posts.select(F.explode(F.array_distinct(F.transform("hashtags", lambda h: F.lower(h)))).alias("hashtag"), "lang")
    return tags.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("lang") == "en").alias("english")
    )


def hashtag_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running deliveries per hashtag over the post stream, as a named in-memory view."""
    name = f"hashtag_counts_{uuid.uuid4().hex[:8]}"
    base = run_folder(spark, "hashtags")
    q = sinks.to_view(hashtag_counts(post_stream(spark, folder)), name, "complete", checkpoint=f"{base}/_checkpoint")
    sinks.run(q)
    return spark.table(name).orderBy(F.col("deliveries").desc(), F.col("hashtag"))


def parsed_posts(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "lang", parse_post_time("created_at").alias("ts"))


def language_windows(parsed: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Posts and distinct posts per language in tumbling windows of creation time."""
    w = F.window("ts", size)
    return (
        parsed.filter(F.col("ts").isNotNull())
        .groupBy(w.alias("w"), "lang")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("post_id").alias("distinct_posts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lang", "posts", "distinct_posts")
    )


def post_language_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Land the post stream with parsed times in a table exactly once, then count posts and
    distinct posts per language in ten-minute windows (a distinct count cannot be kept as
    streaming state, so it is computed over the landed table)."""
    use_utc(spark)
    base = run_folder(spark, "post_windows")
    q = sinks.to_table(parsed_posts(post_stream(spark, folder)), f"{base}/parsed", f"{base}/_checkpoint")
    sinks.run(q)
    return language_windows(vt.read_version(spark, f"{base}/parsed"))


# Reference SQL (DuckDB dialect) for tests of the jobs above.

_PREPARED_FROM = """
SELECT DISTINCT post_id, created_at, try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS ts, text
FROM posts
WHERE lang = 'en' AND retweeted = false AND list_contains(list_transform(hashtags, lambda h: lower(h)), 'lakeweek')
"""

POST_PREPARATION_SQL = _PREPARED_FROM

POST_LANGUAGE_WINDOWS_SQL = """
WITH p AS (SELECT post_id, lang, try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS ts FROM posts)
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end,
       lang, COUNT(*) AS posts, COUNT(DISTINCT post_id) AS distinct_posts
FROM p WHERE ts IS NOT NULL GROUP BY ALL
"""

HASHTAG_RUNNING_COUNTS_SQL = """
WITH t AS (SELECT unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag, lang FROM posts)
SELECT hashtag, COUNT(*) AS deliveries, COUNT(*) FILTER (WHERE lang = 'en') AS english FROM t GROUP BY hashtag
"""

_LEXICON_ROWS = ", ".join(
    [f"('{w}', 1.0)" for w in ("good", "great", "love", "best", "happy", "excellent", "nice", "wonderful", "fast", "win")]
    + [f"('{w}', -1.0)" for w in ("bad", "awful", "hate", "worst", "sad", "terrible", "slow", "broken", "stupid", "lose")]
)

POST_SENTIMENT_TREND_SQL = f"""
WITH p AS ({_PREPARED_FROM}),
lex(word, score) AS (VALUES {_LEXICON_ROWS}),
tok AS (SELECT post_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM p),
sc AS (SELECT t.post_id, AVG(l.score) AS polarity FROM tok t JOIN lex l ON t.word = l.word GROUP BY t.post_id),
s AS (SELECT p.ts, COALESCE(sc.polarity, 0.0) AS polarity FROM p LEFT JOIN sc ON p.post_id = sc.post_id)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       strftime(time_bucket(INTERVAL 1 MINUTE, ts), '%b-%d %H:%M') AS minute_label,
       COUNT(*) AS posts, AVG(polarity) AS avg_polarity, COUNT(*) FILTER (WHERE polarity > 0.1) AS positive_posts
FROM s WHERE ts IS NOT NULL GROUP BY ALL
"""
