"""Team shape: formation lines per match and clustering of matches by shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINES = 3          # defence, midfield, attack
CLUSTERS = 3


def average_positions(players: DataFrame) -> DataFrame:
    """Mean x-y per (match, team, player), mirrored so each team attacks towards +x."""
    avg = (players.groupBy("match_id", "object_type", "object_id")
           .agg(F.avg("x").alias("ax"), F.avg("y").alias("ay")))
    team = Window.partitionBy("match_id", "object_type")
    sign = F.when(F.avg("ax").over(team) > 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return avg.withColumn("depth", F.col("ax") * sign).withColumn("width", F.col("ay"))


def formation_lines(avg: DataFrame) -> DataFrame:
    """Split outfield players into lines at the widest gaps in depth; the deepest player is the keeper."""
    w = Window.partitionBy("match_id", "object_type").orderBy("depth", "object_id")
    ranked = avg.withColumn("_r", F.row_number().over(w))
    outfield = ranked.filter(F.col("_r") > 1)
    gaps = outfield.withColumn("_gap", F.col("depth") - F.lag("depth").over(w))
    widest = Window.partitionBy("match_id", "object_type").orderBy(F.col("_gap").desc_nulls_last(), "_r")
    starts = gaps.withColumn("_new", (F.col("_gap").isNotNull() & (F.row_number().over(widest) < LINES)).cast("int"))
    return starts.withColumn("line", 1 + F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_gap", "_new")


def formation_clusters(players: DataFrame, clusters: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Per (match, team): formation string, line depths, spread and a shape cluster."""
    lines = formation_lines(average_positions(players))
    per_line = lines.groupBy("match_id", "object_type", "line").agg(
        F.count(F.lit(1)).alias("players"), F.avg("depth").alias("line_depth"),
        F.stddev_pop("width").alias("line_width"))
    shape = per_line.groupBy("match_id", "object_type").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "players"))),
                                 lambda s: s.getField("players").cast("string")), "-").alias("formation"),
        *[F.max(F.when(F.col("line") == i, F.col("line_depth"))).alias(f"depth_{i}") for i in range(1, LINES + 1)],
        *[F.max(F.when(F.col("line") == i, F.col("line_width"))).alias(f"width_{i}") for i in range(1, LINES + 1)])
    feats = [f"depth_{i}" for i in range(1, LINES + 1)] + [f"width_{i}" for i in range(1, LINES + 1)]
    shape = shape.na.fill(0.0, subset=feats)
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(shape)
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return (model.transform(vec)
            .select("match_id", F.col("object_type").alias("team"), "formation",
                    *feats, F.col("cluster").cast("int").alias("cluster")))
