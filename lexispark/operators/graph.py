"""Word graphs: edges and vertices from pair tables, connected components, and centrality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.session import materialize, shared_dir


def vertices(edges: DataFrame, src: str, dst: str, name: str = "name") -> DataFrame:
    """Distinct words on any edge."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name)).distinct()


def write_graph(edges: DataFrame, src: str, dst: str, out_dir: str) -> DataFrame:
    """Write ``edges`` and their ``vertices`` under ``out_dir``; return the stored edges."""
    spark = edges.sparkSession
    edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    stored = spark.read.parquet(f"{out_dir}/edges")
    vertices(stored, src, dst).write.mode("overwrite").parquet(f"{out_dir}/vertices")
    return stored


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(word, cluster, size)``: each vertex labelled with the smallest vertex of its component.

    Edges are taken as undirected.  Each round gives every vertex the
    smallest label among itself and its neighbours, then jumps each label to
    its own label (pointer jumping), which roughly halves the remaining
    distance per round.  Rounds go on until no label changes, which always
    happens since labels only decrease.  Labels are checkpointed to the
    shared folder every round, so lineage stays short and a lost executor
    recomputes one round only.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    und = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = und.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "v").checkpoint()
    while True:
        spread = und.join(labels.withColumnRenamed("v", "a"), "a").select(F.col("b").alias("v"), "label")
        relaxed = spread.unionByName(labels).groupBy("v").agg(F.min("label").alias("label")).checkpoint()
        parents = relaxed.select(F.col("v").alias("label"), F.col("label").alias("parent"))
        new_labels = (
            relaxed.join(parents, "label", "left")
            .select("v", F.least(F.col("label"), F.coalesce(F.col("parent"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "v").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("word"), F.col("label").alias("cluster"), "size")


def centrality(edges: DataFrame, src: str, dst: str, n: str = "n", damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(word, in_n, out_n, centrality)``: how often a random walk along the edges is at each vertex.

    The walk follows an outgoing edge in proportion to its ``n``; with
    probability ``1 - damping``, and always where no edge leads on, it jumps
    to any vertex alike.  ``in_n`` and ``out_n`` sum the edges into and out of
    the vertex.  Values sum to 1.

    Each round sends every vertex's value along its edges, one join and one
    sum with partial sums per task, and stores the result.  What all vertices
    get alike is a single number, so vertices that no edge enters have no row.
    Rounds go on until no value changes by more than ``tolerance`` of itself.
    """
    ends = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(n).alias("n"))
    leaving = materialize(ends.groupBy("src").agg(F.sum("n").alias("out_n")))
    ends = materialize(ends.join(leaving, "src").select("src", "dst", "n", (F.col("n") / F.col("out_n")).alias("share")))
    entering = ends.groupBy(F.col("dst").alias("word")).agg(F.sum("n").alias("in_n"))
    words = materialize(
        entering.join(leaving.withColumnRenamed("src", "word"), "word", "full").select("word", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("in_n", "out_n")))
    )
    size = words.count()
    if not size:
        return words.withColumn("centrality", F.lit(None).cast("double"))

    def value(flow: str, base: float) -> Column:
        return damping * F.coalesce(flow, F.lit(0.0)) + F.lit(base)

    # ``flow`` is what the edges bring to a vertex, ``before`` what they brought a round earlier.
    flows = words.select(F.col("word").alias("src"), F.lit(0.0).alias("flow"), F.lit(0.0).alias("before"))
    base, earlier = 1 / size, 0.0
    while True:
        sent = ends.join(flows, "src", "left").select(
            "dst", (F.col("share") * value("flow", base)).alias("now"), (F.col("share") * value("before", earlier)).alias("then")
        )
        flows = materialize(sent.groupBy(F.col("dst").alias("src")).agg(F.sum("now").alias("flow"), F.sum("then").alias("before")))
        total = flows.agg(F.sum("flow")).first()[0]
        earlier, base = base, (1 - damping * total) / size
        change = flows.agg(F.max(F.abs(value("flow", base) / value("before", earlier) - 1))).first()[0]
        if max(change, abs(base / earlier - 1)) <= tolerance:
            return words.join(flows.withColumnRenamed("src", "word"), "word", "left").select("word", "in_n", "out_n", value("flow", base).alias("centrality"))
