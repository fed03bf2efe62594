"""Reply-graph jobs: thread roots, handle communities and influence ranks.

Each is an iterative DataFrame job.  The Spark driver only counts or compares a few
numbers per round; the state lives in DataFrames and is checkpointed to the
shared folder after every round, so plans stay small and a lost executor
costs at most one round of recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.operators.versions import latest_versions
from postmart.session import new_output_root, reliable_checkpoint

#: How many edges of a graph one task takes in each round.
EDGES_PER_TASK = 100_000


def _is_parent(c: F.Column) -> F.Column:
    return c.isNotNull() & ~c.isin("", "NaN")


def _round_state(df: DataFrame) -> DataFrame:
    """Materialise one round's state in the shared checkpoint folder.

    Every round joins the state with itself, so without cutting the lineage
    the plan would double in size each round.
    """
    return reliable_checkpoint(df)


def reply_threads(fetched: DataFrame) -> DataFrame:
    """Thread root and depth of each post by pointer jumping over reply links.

    Each round replaces every pointer by its target's pointer and adds the
    distances, so a chain of length d resolves in about log2(d) rounds.  A
    pointer that is still moving after its distance exceeds the number of
    posts must be in or lead into a cycle; its root and depth are NULL.
    """
    lv = latest_versions(fetched, ["in_reply_to_status_id"])
    posts = lv.select("id", F.when(_is_parent(F.col("in_reply_to_status_id")),
                                   F.col("in_reply_to_status_id")).alias("parent")).cache()
    n = posts.count()
    known = posts.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    state = (posts.join(known, "parent", "left")
             .select("id", "parent", F.when(F.col("_known"), F.col("parent")).alias("ptr"))
             .withColumn("dist", F.when(F.col("ptr").isNotNull(), 1).otherwise(0).cast("long")))
    base = state.select("id", "parent")
    state = state.select("id", "ptr", "dist")
    round_no = 0
    while True:
        nxt = state.alias("a").join(state.alias("b"), F.col("a.ptr") == F.col("b.id"), "left")
        moving = F.col("b.ptr").isNotNull() & (F.col("a.dist") <= n)
        state2 = nxt.select(
            F.col("a.id").alias("id"),
            F.when(moving, F.col("b.ptr")).otherwise(F.col("a.ptr")).alias("ptr"),
            F.when(moving, F.col("a.dist") + F.col("b.dist")).otherwise(F.col("a.dist")).alias("dist"),
            moving.alias("_moved"))
        state2 = _round_state(state2)
        active = state2.where("_moved").count()
        state = state2.drop("_moved")
        round_no += 1
        if active == 0:
            break
    cyc = F.col("dist") > n
    roots = state.join(base, "id")
    root_id = F.when(cyc, F.lit(None).cast("string")).when(F.col("ptr").isNull(), F.col("id")).otherwise(F.col("ptr"))
    resolved = roots.select("id", root_id.alias("root_id"),
                            F.when(cyc, F.lit(None).cast("int")).otherwise(F.col("dist").cast("int")).alias("depth"))
    root_parent = base.select(F.col("id").alias("root_id"), F.col("parent").alias("root_parent"))
    out = resolved.join(root_parent, "root_id", "left")
    return out.select("id", "root_id", "depth",
                      (F.col("root_id").isNotNull() & F.col("root_parent").isNotNull()).alias("parent_missing"))


def reply_links(fetched: DataFrame) -> DataFrame:
    """(author handle, replied-to handle) of replies among latest versions, both non-NULL."""
    lv = latest_versions(fetched, ["in_reply_to_status_id", "in_reply_to_screen_name", "user.screen_name"])
    return (lv.where(_is_parent(F.col("in_reply_to_status_id")))
            .select(F.col("user.screen_name").alias("src"), F.col("in_reply_to_screen_name").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def reply_components(fetched: DataFrame) -> DataFrame:
    """Connected handle communities of the undirected reply graph, labelled by their smallest handle.

    Rounds alternate min-label propagation along edges with pointer jumping
    (a label takes its label's label), which converges in few rounds.  The
    per-handle minimum is a combinable aggregate, so a very connected handle
    is reduced map-side.
    """
    links = reply_links(fetched)
    # Edges are cached hash-partitioned by the handle they are joined on, and
    # the labels are partitioned the same way each round.
    parts = int(fetched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (links.select(F.col("src").alias("a"), F.col("dst").alias("b"))
             .unionByName(links.select(F.col("dst").alias("a"), F.col("src").alias("b")))
             .where(F.col("a") != F.col("b")).distinct().repartition(parts, "b").cache())
    nodes = links.select(F.col("src").alias("v")).unionByName(links.select(F.col("dst").alias("v"))).distinct()
    labels = nodes.select("v", F.col("v").alias("label"))
    round_no = 0
    while True:
        via_edges = (edges.join(labels.withColumnRenamed("v", "b").repartition(parts, "b"), "b")
                     .groupBy(F.col("a").alias("v")).agg(F.min("label").alias("nb")))
        step = (labels.join(via_edges, "v", "left")
                .select("v", F.least("label", F.coalesce("nb", "label")).alias("label")))
        hop = step.select(F.col("v").alias("label"), F.col("label").alias("label2"))
        jumped = step.join(hop, "label", "left").select(
            "v", F.least("label", F.coalesce("label2", "label")).alias("label"))
        jumped = _round_state(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")).count()
        labels = jumped
        round_no += 1
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("screen_name"),
                                              F.col("label").alias("component"), "size")


def _rounds_session(spark: SparkSession, edges: int) -> SparkSession:
    """A session for many short rounds over ``edges`` rows: tasks as the graph needs them, plans that are made once.

    The graph is far smaller than the posts it comes from.  With the caller's number
    of partitions, starting tasks would take longer than the rounds themselves.
    """
    rounds = spark.newSession()
    for key, value in {"spark.sql.shuffle.partitions": edges // EDGES_PER_TASK + 1, "spark.sql.adaptive.enabled": False,
                       "spark.sql.autoBroadcastJoinThreshold": -1}.items():
        rounds.conf.set(key, value)
    return rounds


def author_rank(fetched: DataFrame, damping: float = 0.85, tol: float = 5e-7, max_rounds: int = 400, rounds_per_step: int = 8) -> DataFrame:
    """Damped random-walk ranks of handles over the weighted reply graph.

    r(b) = (1-d)/N + d * (sum over a->b of r(a) w(a,b) / W(a) + D/N), where D is
    the rank held by handles without outgoing replies.  The terms with N are the
    same for all handles, so the ranks are proportional to x(b) = 1 + d * (sum over
    a->b of x(a) w(a,b) / W(a)), and only x is iterated.  Handles that nobody
    replies to keep x = 1 and take no part in the rounds.  Each step runs several
    rounds in one job; the last one changes no x by more than a share of ``tol``,
    which leaves a smaller error still.  Fails if that takes more than ``max_rounds``.
    """
    spark = fetched.sparkSession
    weights = _round_state(reply_links(fetched).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")))
    totals = weights.groupBy("src").agg(F.sum("w").alias("total"))
    shares = weights.join(totals, "src").select("src", "dst", (damping * F.col("w") / F.col("total")).alias("share"))
    # The rounds work on numbers; the checkpoint keeps each handle's number the same.
    reached = _round_state(weights.select("dst").distinct().select("dst", F.monotonically_increasing_id().alias("b")))
    numbered = shares.join(reached, "dst").join(reached.select(F.col("dst").alias("src"), F.col("b").alias("a")), "src", "left")
    folder = new_output_root(spark, "author_rank")
    numbered.select("a", "b", "share").write.parquet(f"{folder}/shares")

    rounds = _rounds_session(spark, spark.read.parquet(f"{folder}/shares").count())
    stored = rounds.read.parquet(f"{folder}/shares")
    # Cached as the rounds need them, so that a round shuffles and sorts nothing but sums.
    edges = stored.where("a is not null").repartition("a").sortWithinPartitions("a").cache()
    fixed = _round_state(stored.groupBy("b").agg((1 + F.sum(F.when(F.col("a").isNull(), F.col("share")).otherwise(0.0))).alias("x")))
    state = fixed
    for _ in range(0, max_rounds, rounds_per_step):
        before = state
        for _ in range(rounds_per_step):
            given = edges.join(state.withColumnRenamed("b", "a"), "a").select("b", (F.col("share") * F.col("x")).alias("x"))
            state = given.union(fixed).groupBy("b").agg(F.sum("x").alias("x"))
        state = _round_state(state)
        change = state.join(before.withColumnRenamed("x", "x0"), "b").agg(F.max((F.col("x") - F.col("x0")) / F.col("x"))).first()[0]
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by more than {tol} after {max_rounds} rounds")
    edges.unpersist()
    state.write.parquet(f"{folder}/reached")
    others = weights.select("src").distinct().join(reached.select(F.col("dst").alias("src")), "src", "left_anti").select("src", F.lit(1.0))
    everyone = _round_state(reached.join(spark.read.schema("b long, x double").parquet(f"{folder}/reached"), "b").select("dst", "x").union(others))
    return everyone.select(F.col("dst").alias("screen_name"), (F.col("x") / everyone.select(F.sum("x")).scalar()).alias("rank"))
