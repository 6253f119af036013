"""Near-duplicate vectors, found through a graph of nearest neighbours.

The graph starts from leaves: vectors sorted by the sides of random planes they lie on, cut into
runs of equal length whose members are compared with each other.  It is then refined by
NN-descent: the neighbours of every vector are compared with one another, and each keeps the
nearest it has met.  Some vectors get a partner just within the threshold, and the search goes on
until it has found nearly all of these hardest links, however rare links are in the table.

Vectors whose list holds nothing but links may have more of them than the list can hold, so they
are compared with all vectors, and their whole group is counted in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.columns import shuffle_partitions
from basketry.llm.components import connected_components
from basketry.session import checkpoint_root

# Vectors that are compared with each other in one matrix product.
BLOCK_ROWS = 512

NEIGHBOURS = 12
PLANES = 30
FORESTS = 6

# Vectors that get a made-up partner at the threshold, and the share of partners to be found.
AUDITED = 1024
AUDITED_RECALL = 0.98

# Bytes of crowded vectors that each task holds while it compares them with its own.
CROWDED_BYTES = 64_000_000

# Single precision finds neighbours; links are decided in double precision.
SEARCH_MARGIN = 1e-4


def _matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    """Binary vectors of one length as the rows of a matrix."""
    joined = b"".join(vectors.to_pylist())
    return np.frombuffer(joined, dtype=kind).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1), dtype=kind)


def _add_units(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Add ``unit``: the vector at length one, as doubles; null where it has no direction."""
    length = vectors.agg(F.coalesce(F.max(F.size(vector_col)), F.lit(0))).first()[0]

    @F.arrow_udf("binary")
    def unit(values: pa.Array) -> pa.Array:
        out = []
        for v in values:
            own = np.array(v.as_py() or [None], dtype=np.float64)
            largest = np.abs(own).max()
            if not np.isfinite(largest) or largest == 0:
                out.append(None)
                continue
            padded = np.zeros(length)
            padded[:len(own)] = own / largest
            out.append((padded / np.linalg.norm(padded) + 0.0).tobytes())
        return pa.array(out, pa.binary())

    return vectors.withColumn("unit", unit(F.col(vector_col)))


def _nearest(nodes: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the ``most`` nearest other nodes among the rows: node, other, cosine."""
    cosines = rows @ rows.T
    cosines[nodes[:, None] == nodes] = -2
    most = min(most, len(nodes) - 1)
    if most < 1:
        return nodes[:0], nodes[:0], cosines[0, :0]
    best = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
    near = np.take_along_axis(cosines, best, axis=1).ravel()
    real = near > -2
    return np.repeat(nodes, most)[real], nodes[best].ravel()[real], near[real]


def _links_batch(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, (np.int64, np.int64, np.float32))],
                                      names=["node", "other", "cosine"])


def _from_leaves(nodes: DataFrame, forests: int, most: int, seed: int) -> DataFrame:
    """Neighbours among vectors on the same sides of random planes, for several sets of planes."""

    @F.arrow_udf("array<long>")
    def sides(units: pa.Array) -> pa.Array:
        rows = _matrix(units, np.float32)
        planes = np.random.default_rng(seed).standard_normal((rows.shape[1], forests * PLANES)).astype(np.float32)
        bits = (rows @ planes > 0).reshape(len(rows), forests, PLANES)
        return pa.array((bits @ (1 << np.arange(PLANES, dtype=np.int64)[::-1])).tolist(), pa.list_(pa.int64()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), np.float32)
            cuts = np.linspace(0, len(ids), -(-len(ids) // BLOCK_ROWS) + 1).astype(int)
            yield _links_batch([_nearest(ids[a:b], rows[a:b], most) for a, b in zip(cuts, cuts[1:])])

    placed = nodes.select("node", "search", F.posexplode(sides("search")).alias("forest", "side"))
    order = ("forest", "side", F.xxhash64("node"))
    return (placed.repartitionByRange(shuffle_partitions(nodes), *order).sortWithinPartitions(*order)
            .select("node", "search").mapInArrow(compare, "node long, other long, cosine float"))


def _keep_nearest(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest distinct neighbours of each node."""
    in_order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return (found.repartition("node").groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("_place", F.row_number().over(in_order)).where(F.col("_place") <= most).drop("_place"))


def _from_neighbours(nodes: DataFrame, lists: DataFrame, most: int) -> DataFrame:
    """Neighbours among the neighbours of each node, in both directions.

    Of those that name a node as their neighbour, as many take part as its own list may hold.
    """
    back = Window.partitionBy("other").orderBy(F.xxhash64("node", "other"))
    naming = (lists.withColumn("_place", F.row_number().over(back)).where(F.col("_place") <= most)
              .select(F.col("other").alias("middle"), "node"))
    around = (lists.select(F.col("node").alias("middle"), F.col("other").alias("node")).union(naming)
              .union(nodes.select(F.col("node").alias("middle"), "node")).distinct())
    groups = (around.join(nodes.select("node", "search"), "node").groupBy("middle")
              .agg(F.collect_list(F.struct("node", "search")).alias("members")).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ids, rows = members.flatten().field(0).to_numpy(), _matrix(members.flatten().field(1), np.float32)
            cuts = np.cumsum([0, *members.value_lengths().to_pylist()])
            yield _links_batch([_nearest(ids[a:b], rows[a:b], max(2, most // 3)) for a, b in zip(cuts, cuts[1:])])

    return groups.mapInArrow(compare, "node long, other long, cosine float")


def _with_partners(nodes: DataFrame, threshold: float) -> DataFrame:
    """``key`` and ``search`` of all nodes, and of a partner at the threshold for ``AUDITED`` of them.

    The partner of ``key`` is ``-1 - key``.  Its direction from the node is random.
    """
    cosine = min(threshold, 1.0)

    @F.arrow_udf("binary")
    def partner(keys: pa.Array, units: pa.Array) -> pa.Array:
        rows = _matrix(units, np.float32).astype(np.float64)
        aside = np.array([np.random.default_rng(k).standard_normal(rows.shape[1]) for k in keys.to_pylist()]).reshape(rows.shape)
        aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        beside = cosine * rows + np.sqrt(1 - cosine ** 2) * aside
        return pa.array([r.tobytes() for r in beside.astype(np.float32)], pa.binary())

    chosen = nodes.orderBy(F.xxhash64("key")).limit(AUDITED)
    return nodes.select("key", "search").union(chosen.select(-1 - F.col("key"), partner("key", "search")))


def _recall(lists: DataFrame, threshold: float, most: int) -> float:
    """Share of the partners that are listed, or whose list or node's list holds nothing but links."""
    links = F.count_if(F.col("cosine") >= threshold - SEARCH_MARGIN)
    settled = lists.groupBy("node").agg((F.bool_or(F.col("other") == -1 - F.col("node")) | (links >= most)).alias("settled"))
    pairs = (settled.groupBy(F.greatest("node", -1 - F.col("node")).alias("pair"))
             .agg(F.bool_or("settled").alias("settled"), F.min("node").alias("least")).where("least < 0"))
    return pairs.agg(F.coalesce(F.avg(F.col("settled").cast("double")), F.lit(1.0))).first()[0]


def neighbour_lists(nodes: DataFrame, threshold: float, most: int) -> tuple[DataFrame, DataFrame]:
    """Links among about the ``most`` nearest neighbours of each node, and the crowded nodes.

    Links have ``node``, ``other`` and ``cosine``.  The list of a crowded ``node`` holds nothing but
    links, so it may have more.  Further leaves and rounds follow until ``AUDITED_RECALL`` of the
    partners are found; the larger the table, the more it takes.
    """
    keyed = nodes.select("node", "search").withColumn("key", F.monotonically_increasing_id()).checkpoint()
    searched = _with_partners(keyed, threshold).withColumnRenamed("key", "node").checkpoint()
    lists = _keep_nearest(_from_leaves(searched, FORESTS, most, 0), most).checkpoint()
    for seed in count(1):
        lists = _keep_nearest(lists.union(_from_neighbours(searched, lists, most)), most).checkpoint()
        if _recall(lists, threshold, most) >= AUDITED_RECALL:
            break
        lists = _keep_nearest(lists.union(_from_leaves(searched, FORESTS, most, seed)), most).checkpoint()

    near = lists.where((F.col("cosine") >= threshold - SEARCH_MARGIN) & (F.col("node") >= 0))
    names = keyed.select(F.col("key").alias("_key"), F.col("node").alias("_name"))

    def named(rows: DataFrame, column: str) -> DataFrame:
        return rows.join(names, F.col(column) == F.col("_key")).withColumn(column, F.col("_name")).drop("_key", "_name")

    crowded = near.groupBy("node").agg(F.count("other").alias("links")).where(F.col("links") >= most).select("node")
    return named(named(near, "node"), "other"), named(crowded, "node")


def _links_between_groups(nodes: DataFrame, components: DataFrame, crowded: DataFrame, threshold: float) -> DataFrame:
    """``a`` and ``b``: links that join the group of a crowded node to another group.

    Crowded nodes are compared with all nodes, a bounded number of them at a time.  Of the links
    between two groups a batch of nodes passes on one, since one is enough to join them.
    """
    grouped = (nodes.join(components, "node", "left")
               .select("node", F.coalesce("component", "node").alias("component"), "unit").checkpoint())
    asked = grouped.join(crowded, "node").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    parts = -(-(asked.agg(F.sum(F.length("unit"))).first()[0] or 0) // CROWDED_BYTES)
    found = grouped.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)

    def joined(part: int) -> DataFrame:
        chosen = asked.where(F.pmod(F.xxhash64("place"), F.lit(parts)) == part).select("node", "component", "unit").toArrow()
        shared = nodes.sparkSession.sparkContext.broadcast(
            (chosen.column(0).to_numpy(), chosen.column(1).to_numpy(), _matrix(chosen.column(2).combine_chunks(), np.float64)))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, groups, rows = shared.value
            for batch in batches:
                own, own_groups, own_rows = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), np.float64)
                links = {}
                for i in range(0, len(own), BLOCK_ROWS):
                    for j in range(0, len(ids), BLOCK_ROWS):
                        near = own_rows[i:i + BLOCK_ROWS] @ rows[j:j + BLOCK_ROWS].T >= threshold
                        near &= own_groups[i:i + BLOCK_ROWS, None] != groups[j:j + BLOCK_ROWS]
                        x, y = np.nonzero(near)
                        pairs, at = np.unique(np.stack([own_groups[i + x], groups[j + y]]), axis=1, return_index=True)
                        links.update(zip(zip(*pairs.tolist()), zip(own[i + x[at]].tolist(), ids[j + y[at]].tolist())))
                ends = np.array(list(links.values()), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        return grouped.mapInArrow(compare, "a long, b long").checkpoint()

    for part in range(parts):
        found = found.union(joined(part))
    return found


def _exact_links(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """``a`` and ``b`` of the listed pairs whose cosine in double precision reaches the threshold."""

    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((_matrix(left, np.float64) * _matrix(right, np.float64)).sum(axis=1))

    pairs = (lists.where(F.col("cosine") >= threshold - SEARCH_MARGIN)
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    ends = (pairs.join(nodes.select(F.col("node").alias("a"), F.col("unit").alias("ua")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("unit").alias("ub")), "b"))
    return ends.where(cosine("ua", "ub") >= threshold).select("a", "b")


def _links_in_groups(members: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``links`` (rows within the threshold, its own included) by comparing whole groups.

    Groups are cut into parts, and each task compares two parts and adds up links, so no task
    holds a group and no pair becomes a row.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("node") / BLOCK_ROWS).cast("int").alias("parts"))
    cut = (members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("component", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
                   "part", "node", "copies", "unit"))

    def compare(pair: pa.Table) -> pa.Table:
        pair = pair.combine_chunks()
        part, ids, copies = (pair.column(c).to_numpy() for c in ("part", "node", "copies"))
        rows = _matrix(pair.column("unit").chunk(0), np.float64)
        first = part == pair.column("low")[0].as_py()
        if first.all() and pair.column("high")[0].as_py() == part[0]:
            near = rows @ rows.T >= threshold
            np.fill_diagonal(near, True)
            links = near @ copies
        else:
            near = rows[first] @ rows[~first].T >= threshold
            links = np.concatenate([near @ copies[~first], copies[first] @ near])
            ids = np.concatenate([ids[first], ids[~first]])
        return pa.table({"node": ids, "links": links.astype(np.int64)})

    # The rows come parted by group alone, which would put all parts of a group into one task.
    pairs = cut.repartition("component", "low", "high")
    return (pairs.groupBy("component", "low", "high").applyInArrow(compare, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, neighbours: int = NEIGHBOURS,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors link at a cosine of ``threshold`` or more.  ``n_links`` counts the rows linked
    directly, ``component_id`` is the smallest identifier reachable over links, and one row of each
    component is kept.  Vectors that are null, zero or hold null or non-finite components link
    with nothing, nor do rows with a null identifier; a shorter vector counts as if zeros
    followed.  Equal vectors are compared once.  An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    rows = (_add_units(vectors.select(F.col(id_col).cast("long").alias("id"), vector_col), vector_col)
            .select("id", F.when(F.col("id").isNotNull(), F.col("unit")).alias("unit"))
            .withColumn("same", F.sha1("unit")).checkpoint())

    @F.arrow_udf("binary")
    def single(units: pa.Array) -> pa.Array:
        return pa.array([r.tobytes() for r in _matrix(units, np.float64).astype(np.float32)], pa.binary())

    nodes = (rows.where("unit is not null").groupBy("same")
             .agg(F.min("id").alias("node"), F.count("id").alias("copies"), F.first("unit").alias("unit"))
             .withColumn("search", single("unit")).checkpoint())
    lists, crowded = neighbour_lists(nodes, threshold, neighbours)
    links = _exact_links(nodes, lists, threshold).checkpoint()
    components = connected_components(links, "a", "b")

    both = links.union(links.select("b", "a")).toDF("node", "other")
    counted = (both.join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node")
               .agg(F.sum("copies").alias("linked")))
    crowded = crowded.checkpoint()
    between = _links_between_groups(nodes, components, crowded, threshold)
    if not between.isEmpty():
        components = connected_components(links.union(between), "a", "b")
    members = components.join(components.join(crowded, "node").select("component").distinct(), "component").join(nodes.select("node", "copies", "unit"), "node")
    groups = (nodes.select("same", "node", "copies").join(counted, "node", "left").join(components, "node", "left")
              .join(_links_in_groups(members, threshold), "node", "left")
              .select("same", F.coalesce("component", "node").alias("component_id"),
                      (F.coalesce("links", F.col("copies") + F.coalesce("linked", F.lit(0))) - 1).alias("n_links")))
    return (rows.select("id", "same").join(groups, "same", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
