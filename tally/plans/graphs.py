"""Graph jobs over the related-video links of the crawl.

Nodes are every distinct video id of the crawl; edges are the distinct related-video links of the
current snapshots whose target is a crawled video, self links dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.graph import connected_components, pagerank, triangle_counts
from tally.plans.videos import RELATED_VIDEO_EDGES_SQL, known_ids, related_edges
from tally.sources.tables import read_table


def _graph(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    videos = read_table(spark, tables, "videos")
    nodes = known_ids(videos).select(F.col("video_id").alias("id"))
    edges = related_edges(videos).where(F.col("dst_known")).select("src", "dst")
    return nodes, edges


def related_video_pagerank(spark: SparkSession, tables: str, damping: float = 0.85) -> DataFrame:
    """PageRank of videos over the related-video graph (scores sum to 1)."""
    nodes, edges = _graph(spark, tables)
    return pagerank(nodes, edges, damping).select(F.col("id").alias("video_id"), "score")


def related_video_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected groups of videos linked by related lists in either direction, each named by its
    smallest video id, with the group size."""
    nodes, edges = _graph(spark, tables)
    return connected_components(nodes, edges).select(
        F.col("id").alias("video_id"), "component", "component_size"
    )


def related_video_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """How tightly each video's neighbourhood is knit: its neighbours over related lists in either
    direction, the pairs of them that are neighbours too, and the share of such pairs among all."""
    nodes, edges = _graph(spark, tables)
    n = F.col("n_neighbours")
    return triangle_counts(nodes, edges).select(
        F.col("id").alias("video_id"), "n_neighbours", "n_triangles",
        (F.col("n_triangles") / F.nullif(n * (n - 1) / 2, F.lit(0.0))).alias("clustering"),
    )


# DuckDB statement of the clustering, by joining all pairs of neighbours.
RELATED_VIDEO_CLUSTERING_SQL = f"""
WITH edges AS ({RELATED_VIDEO_EDGES_SQL}),
links AS (
  SELECT src AS a, dst AS b FROM edges WHERE dst_known UNION SELECT dst, src FROM edges WHERE dst_known
), degrees AS (SELECT a AS video_id, count(*) AS n FROM links GROUP BY a),
triangles AS (
  SELECT x.a AS video_id, count(*) AS n
  FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT v.video_id, coalesce(d.n, 0) AS n_neighbours, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM (SELECT DISTINCT video_id FROM videos) v
LEFT JOIN degrees d USING (video_id) LEFT JOIN triangles t USING (video_id)
"""
