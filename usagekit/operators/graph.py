"""PageRank over an edge table, as iterated joins and partial aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_rank(edges: DataFrame, src: str = "src", dst: str = "dst", iterations: int = 20,
              damping: float = 0.85, checkpoint_every: int = 5, edges_per_task: int = 1_000_000) -> DataFrame:
    """Unnormalised PageRank: ranks start at 1, each round sets (1 - d) + d * sum(rank(u) / out(u)).

    Edges are distinct pairs (self links kept). Every page on either side is a
    vertex; a page without in-links gets 1 - d and rank leaving a page without
    out-links is lost.

    A source page with more than ``edges_per_task`` out-links has its edges
    split into ceil(out / edges_per_task) salt buckets (by a hash of the
    target) and its rank row copied once per bucket, so a hub page never puts
    its whole edge list in one task. Edges with degree and salt are written
    once to the checkpoint folder, partitioned by (source, salt); contributions
    are summed per target with a map-side combine; ranks are checkpointed
    every few rounds so the plan does not grow with the iteration count.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out")) \
        .withColumn("salts", F.greatest(F.lit(1), F.ceil(F.col("out") / F.lit(edges_per_task))).cast("int"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (e.join(out_deg, "src")
             .withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int"))
             .select("src", "salt", "dst", "out")
             .repartition(parts, "src", "salt").checkpoint())
    fan = out_deg.select("src", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")).checkpoint()
    vertices = (e.select(F.col("src").alias("page")).union(e.select(F.col("dst").alias("page")))
                .distinct().checkpoint())
    ranks = vertices.withColumn("rank", F.lit(1.0))
    for i in range(iterations):
        sending = fan.join(ranks.withColumnRenamed("page", "src"), "src")
        contribs = links.join(sending, ["src", "salt"]).select("dst", (F.col("rank") / F.col("out")).alias("c"))
        sums = contribs.groupBy("dst").agg(F.sum("c").alias("s")).withColumnRenamed("dst", "page")
        ranks = vertices.join(sums, "page", "left").select(
            "page", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank"))
        if (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = ranks.checkpoint()
    return ranks
