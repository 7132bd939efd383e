"""Jobs over the video crawl.

A video is crawled repeatedly; its *snapshot* is the crawl with the greatest ``crawled_at`` (rows
tying on video id and crawl time are copies). Snapshots are chosen with a partially aggregated
``max_by`` per video, so a video crawled a million times costs one partial row per task. Categories
are trimmed of characters U+0000..U+0020; case matters; null or then-empty categories are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.exact import exact_sum
from tally.functions.text import strip_control
from tally.operators.core import count_by
from tally.operators.rank import top_k, top_k_per_group
from tally.operators.snapshot import latest_by
from tally.sinks.text import key_value_lines
from tally.sources.tables import read_table

VIDEO_COLUMNS = [
    "video_id", "uploader", "age_days", "category", "length_sec", "views", "rating",
    "n_ratings", "n_comments", "related", "crawled_at",
]


def _videos(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "videos")


def clean_category(c: Column | str = "category") -> Column:
    """Category trimmed of characters U+0000..U+0020; null when null or then empty."""
    trimmed = strip_control(c)
    return F.when(trimmed != F.lit(""), trimmed)


def snapshots(videos: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The latest crawl of every video (all columns unless ``cols`` names the ones needed)."""
    return latest_by(videos, ["video_id"], "crawled_at", cols)


def latest_video_crawl(spark: SparkSession, tables: str) -> DataFrame:
    """The current snapshot of every video with all its columns, related list in order."""
    return snapshots(_videos(spark, tables)).select(*VIDEO_COLUMNS)


def upsert_snapshots(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge newly arrived crawls into a snapshot table keyed by video id; a newer crawl wins."""
    return snapshots(current.select(*VIDEO_COLUMNS).unionByName(arriving.select(*VIDEO_COLUMNS)))


def top_categories(videos: DataFrame, k: int = 5) -> DataFrame:
    """The k trimmed categories with the highest unweighted mean rating over every crawl row,
    lowest score first; ties go to the category first in binary order."""
    rated = videos.select(clean_category().alias("category"), "rating").where(
        F.col("category").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    means = rated.groupBy("category").agg(F.avg("rating").cast("double").alias("avg_rating"))
    return top_k(means, "avg_rating", k, "category", emit="asc")


def top_video_categories(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k video categories with the highest unweighted mean page rating."""
    return top_categories(_videos(spark, tables), k)


def top_video_category_lines(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """``category<TAB>avg_rating`` lines, lowest score first."""
    return key_value_lines(top_video_categories(spark, tables, k), ["category"], ["avg_rating"])


def _categorized_snapshots(spark: SparkSession, tables: str, cols: list[str]) -> DataFrame:
    snaps = snapshots(_videos(spark, tables), ["category", *cols])
    return snaps.withColumn("category", clean_category()).where(F.col("category").isNotNull())


def category_view_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per category over current snapshots: videos, total views, ratings and comments."""
    snaps = _categorized_snapshots(spark, tables, ["views", "n_ratings", "n_comments"])
    return snaps.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        exact_sum("views", "sum of views").alias("total_views"),
        exact_sum("n_ratings", "sum of ratings").alias("total_ratings"),
        exact_sum("n_comments", "sum of comments").alias("total_comments"),
    )


def top_videos_per_category(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k most viewed current snapshots of each category, ranked 1..k (ties by video id)."""
    snaps = _categorized_snapshots(spark, tables, ["views"])
    best = top_k_per_group(snaps, "category", "views", k, "video_id")
    return best.select("category", F.col("rank").cast("int"), "video_id", "views")


def category_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Per trimmed category over current snapshots: comments and ratings per thousand views (sums
    over the category's snapshots, null without views) and the median running time.

    The median comes from a partially merged percentile summary whose rank error is at most
    1/10,000 of the category's snapshots, which is exact for categories below about 5,000
    snapshots and bounded memory for the largest.
    """
    snaps = _categorized_snapshots(spark, tables, ["views", "n_ratings", "n_comments", "length_sec"])
    views = exact_sum("views", "sum of views")

    def per_thousand_views(counter: str) -> Column:
        return F.when(views > 0, exact_sum(counter, f"sum of {counter}") * F.lit(1000.0) / views)

    return snaps.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        per_thousand_views("n_comments").cast("double").alias("comments_per_1k_views"),
        per_thousand_views("n_ratings").cast("double").alias("ratings_per_1k_views"),
        F.percentile_approx("length_sec", 0.5, 10000).cast("int").alias("median_length_sec"),
    )


def uploader_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per uploader over current snapshots: videos, total views and mean rating of the snapshots
    that have ratings (null when none has)."""
    snaps = snapshots(_videos(spark, tables), ["uploader", "views", "rating", "n_ratings"])
    rated = (F.col("n_ratings") > 0) & F.col("rating").isNotNull() & ~F.isnan("rating")
    return (
        snaps.where(F.col("uploader").isNotNull())
        .groupBy("uploader")
        .agg(
            F.count(F.lit(1)).alias("n_videos"),
            exact_sum("views", "sum of views").alias("total_views"),
            F.avg(F.when(rated, F.col("rating"))).cast("double").alias("avg_rating"),
        )
    )


def uploader_category_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per uploader and trimmed category over current snapshots: videos, their share of the
    uploader's categorized snapshots, and whether it is the uploader's dominant category (most
    videos, ties to the category first in binary order).

    Snapshots are counted per (uploader, category) first; the per-uploader window then sees one
    row per category, so an uploader with a third of all videos stays a handful of rows.
    """
    snaps = _categorized_snapshots(spark, tables, ["uploader"]).where(F.col("uploader").isNotNull())
    counts = count_by(snaps, ["uploader", "category"], "n_videos")
    per_uploader = Window.partitionBy("uploader")
    ranked = Window.partitionBy("uploader").orderBy(F.desc("n_videos"), F.asc("category"))
    return counts.select(
        "uploader",
        "category",
        "n_videos",
        (F.col("n_videos") / F.sum("n_videos").over(per_uploader)).cast("double").alias("share"),
        (F.row_number().over(ranked) == 1).alias("is_dominant"),
    )


def category_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw category spelling (null included) with its trimmed form and row count."""
    raw = _videos(spark, tables).select(F.col("category").alias("raw_category"))
    counts = count_by(raw, ["raw_category"], "n_rows")
    return counts.select("raw_category", clean_category("raw_category").alias("clean"), "n_rows")


def approx_view_quantiles_per_category(spark: SparkSession, tables: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of views per category over current snapshots.

    ``percentile_approx`` keeps a bounded summary per group that merges partially, with rank
    error at most n / ``accuracy``: 0.1% of n at the default, inside a 0.5% requirement, with a
    summary a tenth the size of the function's default.
    """
    snaps = _categorized_snapshots(spark, tables, ["views"])
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return snaps.groupBy("category").agg(q.alias("_q")).select(
        "category",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# ---------------------------------------------------------------------- related-video graph
def known_ids(videos: DataFrame) -> DataFrame:
    """Every distinct video id of the crawl."""
    return videos.select("video_id").distinct()


def related_pairs(videos: DataFrame) -> DataFrame:
    """Distinct directed pairs ``src, dst`` from each snapshot's related list, self pairs dropped."""
    snaps = snapshots(videos, ["related"])
    return (
        snaps.select(F.col("video_id").alias("src"), F.explode(F.array_distinct("related")).alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _with_known(targets: DataFrame, videos: DataFrame) -> DataFrame:
    """Add ``dst_known``: whether ``dst`` is a crawled video."""
    known = known_ids(videos).select(F.col("video_id").alias("dst"), F.lit(True).alias("_known"))
    return targets.join(known, "dst", "left").select(
        *targets.columns, F.coalesce("_known", F.lit(False)).alias("dst_known")
    )


def related_edges(videos: DataFrame) -> DataFrame:
    """The pairs of :func:`related_pairs` with ``dst_known``."""
    return _with_known(related_pairs(videos), videos)


def related_video_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The related-video graph as distinct directed edges, flagged when the target is unknown."""
    return related_edges(_videos(spark, tables))


def related_in_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct referrers per related-video target, with whether the target is a crawled video. Links are
    counted per target before the join, so a very popular target joins as one row."""
    videos = _videos(spark, tables)
    return _with_known(count_by(related_pairs(videos), ["dst"], "n_referrers"), videos)


def dangling_related_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Related ids that name no crawled video: distinct snapshots listing each, and the first of
    them in binary order. Links are reduced per target before the anti-join."""
    videos = _videos(spark, tables)
    targets = related_pairs(videos).groupBy("dst").agg(
        F.count(F.lit(1)).alias("n_referrers"), F.min("src").alias("first_src")
    )
    return targets.join(known_ids(videos).select(F.col("video_id").alias("dst")), "dst", "left_anti")


def related_category_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Related-video links from each category to each other one, by the ends' current categories.

    Links are counted per source category and target before the target's category is joined, so a very
    popular target joins as one row per category.
    """
    videos = _videos(spark, tables)
    category = snapshots(videos, ["category"]).select("video_id", clean_category("category").alias("category")).dropna()
    sources = category.select(F.col("video_id").alias("src"), F.col("category").alias("src_category"))
    targets = category.select(F.col("video_id").alias("dst"), F.col("category").alias("dst_category"))
    per_target = count_by(related_pairs(videos).join(sources, "src"), ["src_category", "dst"], "n")
    return per_target.join(targets, "dst").groupBy("src_category", "dst_category").agg(F.sum("n").alias("n_links"))


def video_view_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Views each video gained from one crawl to the next, in total and per day."""
    crawls = _videos(spark, tables).groupBy("video_id", "crawled_at").agg(F.max("views").alias("views"))
    earlier = Window.partitionBy("video_id").orderBy("crawled_at")
    gained = (F.col("views") - F.lag("views").over(earlier)).alias("views_gained")
    pairs = crawls.select("video_id", "crawled_at", F.lag("crawled_at").over(earlier).alias("previous_at"), gained)
    days = (F.unix_micros("crawled_at") - F.unix_micros("previous_at")) / F.lit(86_400_000_000)
    return pairs.where(F.col("previous_at").isNotNull()).withColumn("views_per_day", F.col("views_gained") / days)


# ------------------------------------------------------------- DuckDB statements of the jobs
_CLEAN_CATEGORY_SQL = (
    "nullif(regexp_replace(category, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"
)

SNAPSHOTS_SQL = """
SELECT DISTINCT * FROM videos
QUALIFY rank() OVER (PARTITION BY video_id ORDER BY crawled_at DESC) = 1
"""

LATEST_VIDEO_CRAWL_SQL = SNAPSHOTS_SQL

TOP_VIDEO_CATEGORIES_SQL = f"""
SELECT category, avg_rating FROM (
  SELECT {_CLEAN_CATEGORY_SQL} AS category, avg(rating) AS avg_rating
  FROM videos WHERE rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY 1 HAVING category IS NOT NULL)
ORDER BY avg_rating DESC, category LIMIT 5
"""

CATEGORY_VIEW_TOTALS_SQL = f"""
SELECT {_CLEAN_CATEGORY_SQL} AS category, count(*) AS n_videos,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(n_ratings) AS BIGINT) AS total_ratings,
       CAST(sum(n_comments) AS BIGINT) AS total_comments
FROM ({SNAPSHOTS_SQL}) GROUP BY 1 HAVING category IS NOT NULL
"""

TOP_VIDEOS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, video_id, views FROM (
  SELECT {_CLEAN_CATEGORY_SQL} AS category, video_id, views,
         row_number() OVER (PARTITION BY {_CLEAN_CATEGORY_SQL} ORDER BY views DESC, video_id) AS rank
  FROM ({SNAPSHOTS_SQL}))
WHERE category IS NOT NULL AND rank <= 10
"""

UPLOADER_SUMMARY_SQL = f"""
SELECT uploader, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views,
       avg(rating) FILTER (WHERE n_ratings > 0 AND rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating
FROM ({SNAPSHOTS_SQL}) WHERE uploader IS NOT NULL GROUP BY uploader
"""

CATEGORY_NAME_VARIANTS_SQL = f"""
SELECT category AS raw_category, {_CLEAN_CATEGORY_SQL} AS clean, count(*) AS n_rows
FROM videos GROUP BY category
"""

RELATED_VIDEO_EDGES_SQL = f"""
WITH e AS (
  SELECT DISTINCT video_id AS src, unnest(related) AS dst FROM ({SNAPSHOTS_SQL})
)
SELECT src, dst, dst IN (SELECT video_id FROM videos) AS dst_known FROM e WHERE src <> dst
"""

RELATED_IN_DEGREE_SQL = f"""
SELECT dst, count(*) AS n_referrers, any_value(dst_known) AS dst_known
FROM ({RELATED_VIDEO_EDGES_SQL}) GROUP BY dst
"""

DANGLING_RELATED_IDS_SQL = f"""
SELECT dst, count(*) AS n_referrers, min(src) AS first_src
FROM ({RELATED_VIDEO_EDGES_SQL}) WHERE NOT dst_known GROUP BY dst
"""

RELATED_CATEGORY_FLOW_SQL = f"""
WITH c AS (SELECT video_id, {_CLEAN_CATEGORY_SQL} AS category FROM ({SNAPSHOTS_SQL}))
SELECT s.category AS src_category, d.category AS dst_category, count(*) AS n_links
FROM ({RELATED_VIDEO_EDGES_SQL}) e JOIN c s ON e.src = s.video_id JOIN c d ON e.dst = d.video_id
WHERE s.category IS NOT NULL AND d.category IS NOT NULL GROUP BY 1, 2
"""

VIDEO_VIEW_GROWTH_SQL = """
WITH c AS (SELECT DISTINCT video_id, crawled_at, views FROM videos),
p AS (
  SELECT video_id, crawled_at, lag(crawled_at) OVER w AS previous_at, views - lag(views) OVER w AS views_gained
  FROM c WINDOW w AS (PARTITION BY video_id ORDER BY crawled_at)
)
SELECT *, views_gained / ((epoch_us(crawled_at) - epoch_us(previous_at)) / 86400000000.0) AS views_per_day
FROM p WHERE previous_at IS NOT NULL
"""

UPLOADER_CATEGORY_MIX_SQL = f"""
WITH c AS (
  SELECT uploader, {_CLEAN_CATEGORY_SQL} AS category, count(*) AS n_videos
  FROM ({SNAPSHOTS_SQL}) WHERE uploader IS NOT NULL GROUP BY 1, 2 HAVING category IS NOT NULL
)
SELECT uploader, category, n_videos,
       n_videos / sum(n_videos) OVER (PARTITION BY uploader) AS share,
       row_number() OVER (PARTITION BY uploader ORDER BY n_videos DESC, category) = 1 AS is_dominant
FROM c
"""

CATEGORY_ENGAGEMENT_SQL = f"""
SELECT {_CLEAN_CATEGORY_SQL} AS category, count(*) AS n_videos,
       CASE WHEN sum(views) > 0 THEN sum(n_comments) * 1000.0 / sum(views) END AS comments_per_1k_views,
       CASE WHEN sum(views) > 0 THEN sum(n_ratings) * 1000.0 / sum(views) END AS ratings_per_1k_views,
       CAST(quantile_disc(length_sec, 0.5) AS INTEGER) AS median_length_sec
FROM ({SNAPSHOTS_SQL}) GROUP BY 1 HAVING category IS NOT NULL
"""
