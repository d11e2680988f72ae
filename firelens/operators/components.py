"""Connected components of neighbouring fire pixels, as DataFrame rounds.

Edges join each vertex only to the few neighbour keys it can touch (4 offsets
in a month grid, 13 in space-time), so no all-pairs product is ever formed.
Components use the alternating large-star / small-star rounds of Kiveris et
al. (2014): each round is a ``groupBy`` and a join, the number of rounds grows
with the logarithm of the component size rather than its diameter, and every
round's edges are checkpointed to shared storage so the lineage stays short
and a lost executor only replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelens.functions import fire_flag
from firelens.operators.composite import fire_composite
from firelens.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(lo, hi)`` pairs without self loops."""
    return (edges.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
            .where(F.col("lo") != F.col("hi")).distinct())


def _directed(canon: DataFrame) -> DataFrame:
    return canon.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        canon.select(F.col("hi").alias("u"), F.col("lo").alias("v")))


def _smallest_neighbours(directed: DataFrame, split_hubs: bool) -> DataFrame:
    """The smallest neighbour ``m`` of every node ``u``.

    The centre of a large component has most of the links. Grouped by ``u`` itself, the
    result would join the links without a shuffle of its own, and adaptive execution splits
    a large key only where both sides have one. Grouping by the inverted bits of ``u``
    costs a shuffle of one row per node and leaves the centre splittable (``split_hubs``).
    """
    if not split_hubs:
        return directed.groupBy("u").agg(F.min("v").alias("m"))
    return (directed.groupBy(F.bitwise_not("u").alias("inverted")).agg(F.min("v").alias("m"))
            .select(F.bitwise_not("inverted").alias("u"), "m"))


def _large_star(canon: DataFrame, split_hubs: bool = False) -> DataFrame:
    """Every node links its larger neighbours to the smallest node of its neighbourhood."""
    d = _directed(canon)
    m = _smallest_neighbours(d, split_hubs).withColumn("m", F.least("m", "u"))
    return _canonical(d.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(canon: DataFrame, split_hubs: bool = False) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    d = _directed(canon).where(F.col("v") < F.col("u"))
    m = _smallest_neighbours(d, split_hubs)
    linked = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(own))


def _fingerprint(canon: DataFrame):
    row = canon.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)")).alias("h")) \
        .collect()[0]
    return row["n"], row["h"]


def connected_components(vertices: DataFrame, edges: DataFrame, split_hubs: bool = False) -> DataFrame:
    """Component of every vertex: ``(id, component)`` where ``component`` is the smallest id in it.

    ``vertices`` has a ``id`` column, ``edges`` has ``a`` and ``b`` (undirected).
    ``split_hubs`` lets several tasks share the links of one node, for one more shuffle a step.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    canon = _canonical(edges).checkpoint(eager=True)
    last, now = None, _fingerprint(canon)
    while now != last:
        canon = _small_star(_large_star(canon, split_hubs), split_hubs).checkpoint(eager=True)
        last, now = now, _fingerprint(canon)
    roots = _directed(canon).groupBy("u").agg(F.min("v").alias("m"))
    return (vertices.select("id").join(roots, vertices["id"] == roots["u"], "left")
            .select("id", F.least(F.coalesce("m", "id"), F.col("id")).alias("component")))


# Offsets to the neighbours that come later in (dx, dy) order: each undirected pair is emitted once.
_GRID_FORWARD = ((1, -1), (1, 0), (1, 1), (0, 1))
# Space-time offsets (dt, dx, dy) after (0, 0, 0) in lexicographic order: 13 of the 26 neighbours.
_SPACETIME_FORWARD = tuple((dt, dx, dy) for dt in (-1, 0, 1) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                           if (dt, dx, dy) > (0, 0, 0))

_MONTH_SPAN = 10 ** 11
_PIXEL_KEY = 100_000


def burned_clusters(fire_obs: DataFrame) -> DataFrame:
    """Fire pixels of each month grouped into 8-connected clusters.

    ``cluster_id`` is the smallest ``x * 100000 + y`` in the cluster and
    ``cluster_size`` its pixel count.
    """
    ensure_checkpoint_dir(fire_obs.sparkSession)
    fire = fire_composite(fire_obs).where(F.col("fire") == 1)
    # The fire pixel-months feed both the edges and the final labels; keeping them as a checkpoint
    # means the detection table is scanned and aggregated once, not once per use.
    v = fire.select("x", "y", "year", "month",
                    (F.col("year") * 12 + F.col("month") - 1).cast("long").alias("mi")).withColumn(
        "id", F.col("mi") * F.lit(_MONTH_SPAN) + F.col("x").cast("long") * F.lit(_PIXEL_KEY) + F.col("y")
    ).checkpoint(eager=True)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _GRID_FORWARD])
    probes = v.select("id", "mi", "x", "y", F.inline(offsets)).select(
        F.col("id").alias("a"), "mi", (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"))
    edges = probes.join(v.select("mi", "x", "y", F.col("id").alias("b")), ["mi", "x", "y"])
    comp = connected_components(v, edges.select("a", "b"))
    labelled = v.join(comp, "id")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return (labelled.join(sizes, "component")
            .select("x", "y", F.format_string("%04d-%02d", "year", "month").alias("period"),
                    (F.col("component") - F.col("mi") * F.lit(_MONTH_SPAN)).cast("long").alias("cluster_id"),
                    "cluster_size"))


def _spacetime_links(v: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``rid`` of hot pixel-days (``x``, ``y``, ``d``) that touch in different pixels.

    A pixel-day looks at twelve places. It is sent once to each block of 16 x 16 pixels and 16 days that
    these lie in, mostly its own, and the places are listed there, so they are not shuffled one by one.
    """
    offsets = ((0, 0, 0), *(o for o in _SPACETIME_FORWARD if o[1:] != (0, 0)))

    def block(x, y, d):
        return F.struct(*[F.shiftright(c, 4).alias(name) for c, name in ((x, "bx"), (y, "by"), (d, "bd"))])

    def place(dt, dx, dy):
        return F.col("x") + dx, F.col("y") + dy, F.col("d") + dt

    blocks = F.array_distinct(F.array(*[block(*place(*o)) for o in offsets]))
    looks = F.array(*[F.struct(*[c.alias(n) for c, n in zip(place(*o), ("px", "py", "pd"))], F.lit(o == (0, 0, 0)).alias("own")) for o in offsets])
    sent = v.dropna(subset=["x", "y", "d"]).select("*", F.inline(blocks)).repartition("bx", "by", "bd")
    seen = sent.select("rid", "bx", "by", "bd", F.inline(looks)).where(F.struct("bx", "by", "bd") == block(F.col("px"), F.col("py"), F.col("pd")))
    met = seen.groupBy("bx", "by", "bd", "px", "py", "pd").agg(
        F.max(F.when(F.col("own"), F.col("rid"))).alias("b"), F.collect_set(F.when(~F.col("own"), F.col("rid"))).alias("from"))
    return met.where(F.col("b").isNotNull()).select(F.explode("from").alias("a"), "b")


def fire_events(fire_obs: DataFrame) -> DataFrame:
    """Hot detections linked across neighbouring pixels and consecutive days into fire events.

    A vertex is a distinct hot ``(x, y, obs_date)`` identified by its smallest
    detection id, so an event's id is the smallest detection id in it.

    A persistent hot spot burns on thousands of consecutive days, which would
    make a long chain and many component rounds. Each pixel's consecutive hot
    days are therefore first contracted into one run (a window per pixel, whose
    size is bounded by the days in the record), and only the links between runs
    of neighbouring pixels go through the component rounds.
    """
    ensure_checkpoint_dir(fire_obs.sparkSession)
    hot = fire_obs.where(fire_flag("t21") == 1)
    v = (hot.groupBy("x", "y", "obs_date").agg(F.min("detection_id").alias("id"))
         .withColumn("d", F.unix_date("obs_date")))
    v = v.withColumn("run", F.col("d") - F.row_number().over(Window.partitionBy("x", "y").orderBy("d")))
    # The hot pixel-days feed the edges, the vertex list and the final event summary; keeping them as
    # a checkpoint means the detection table is scanned and aggregated once, not once per use.
    v = v.withColumn("rid", F.min("id").over(Window.partitionBy("x", "y", "run"))).select("x", "y", "obs_date", "d", "rid").checkpoint(eager=True)
    runs = v.select("rid").distinct()
    edges = _spacetime_links(v.select("x", "y", "d", "rid"))
    comp = connected_components(runs.select(F.col("rid").alias("id")), edges, split_hubs=True)
    return (v.join(comp, v["rid"] == comp["id"]).drop(comp["id"]).groupBy("component")
            .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
                 F.count_distinct("x", "y").cast("long").alias("pixels"),
                 F.count(F.lit(1)).cast("long").alias("detections"))
            .select(F.col("component").alias("event_id"), "start_date", "end_date", "pixels", "detections"))
