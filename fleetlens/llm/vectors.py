"""Near-duplicate embeddings by searching a robust-pruned neighbour graph.

Vectors of one label make up a district. One with too many rows is split by
centres drawn from it, again and again, and a vector goes to the nearest few.
In a district the vectors are dealt to shards that overlap. On each shard every
vector keeps a few neighbours, near ones and such that lead elsewhere, and the
lists of all shards are united to one flat graph. Every vector searches it from
the shards' medoids and from its own place, greedily, and spreads out from all
that it finds within range. Links are verified in double precision. The recall
is audited against a full comparison for a sample of vectors; where it stays
too low, all vectors of a label are compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.catalog import read_table
from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import stored

MIN_COSINE = 0.98
# Vectors searched as one graph. A larger district is split by about CENTRES of
# its vectors, dealt by tasks of SLICE_ROWS.
DISTRICT_ROWS, CENTRES, SLICE_ROWS = 6_000, 512, 50_000
# Centres with a higher cosine count as one. With fewer than LEAST_CENTRES left,
# nearly all vectors are alike, and to split them would part most links.
SAME_CENTRE, LEAST_CENTRES = 0.9, 8
# Districts, and shards, of a vector: the first try, and one after a bad audit.
OVERLAPS = (3, 6)
TARGET_RECALL = 0.97
AUDITED = 1_024
SHARD_ROWS, NEAREST, FAR, DEGREE, ALPHA = 500, 24, 8, 12, 1.2
BEAM = 12
# Vectors this much below the threshold are still expanded: links lie behind them.
RANGE_SLACK = 0.05
# Rows, queries and found pairs that a task handles at a time.
GRAPH_BATCH, QUERY_BATCH, PAIR_BATCH = 256, 512, 50_000


def distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """One row for each label and vector that can be compared: ``key``,
    ``label``, ``unit`` (length 1), ``copies`` and the smallest id."""
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.col(label_col).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    grouped = rows.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    most = F.array_max(F.transform("vector", F.abs))
    scaled = grouped.withColumn("unit", F.transform("vector", lambda x: x / most))  # squares of huge numbers overflow
    length = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.withColumn("key", F.xxhash64("label", "vector")).select("key", "label", F.transform("unit", lambda x: x / length).alias("unit"), "copies", "first_id")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1) if len(values) else np.empty((0, 0))


def _share(*columns: str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(7), *columns), 11) * F.lit(2.0**-53)


def _nearest_centres(least: float, overlap: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Deal vectors to the cells of their nearest centres; cell -1: not split."""
    reach = 2 * np.arccos(least)

    def deal(rows: pa.Table, centres: pa.Table) -> pa.Table:
        units, drawn = _matrix(rows.column("unit")), _matrix(centres.sort_by("centre").column("direction"))
        chosen: list[int] = []
        for n in range(len(drawn)):
            if not chosen or (drawn[chosen] @ drawn[n]).max() < SAME_CENTRE:
                chosen.append(n)
        if len(chosen) < LEAST_CENTRES or not len(units):
            return rows.select(["district", "key", "unit", "copies"]).append_column("cell", pa.array([-1] * len(rows), pa.int64()))
        angles = np.arccos(np.clip(units @ drawn[chosen].T, -1, 1))
        order = np.argsort(angles, axis=1, kind="stable")[:, :overlap]
        ranked = np.take_along_axis(angles, order, 1)
        # Beyond that reach, all links of the vector have the same nearest centre.
        row, place = np.nonzero(ranked <= ranked[:, :1] + reach)
        return rows.select(["district", "key", "unit", "copies"]).take(pa.array(row)).append_column("cell", pa.array(order[row, place].astype("i8")))

    return deal


def _districts(units: DataFrame, least: float, overlap: int | None) -> DataFrame:
    """``key``, ``unit``, ``copies`` and ``district`` of each vector, a row for
    each of its ``districts``. Without ``overlap`` each label is one district.
    Vectors of different lengths are of different districts."""
    members = units.select(F.xxhash64("label", F.size("unit")).alias("district"), "key", "unit", "copies", F.lit(0).cast("long").alias("cell"))
    split = False
    while overlap:
        sizes = members.where("cell >= 0").groupBy("district").agg(F.count("*").alias("rows")).where(F.col("rows") > DISTRICT_ROWS)
        if sizes.isEmpty():
            break
        split = True
        sizes = sizes.withColumn("slices", F.ceil(F.col("rows") / SLICE_ROWS))
        large = members.join(sizes, "district")
        centres = large.where(_share("district", "key") < CENTRES / F.col("rows")).select("district", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "key", "unit").toDF("home", "home_slice", "centre", "direction")
        sliced = large.withColumn("slice", F.pmod(F.xxhash64("key"), "slices")).drop("rows", "slices", "cell")
        dealt = sliced.groupBy("district", "slice").cogroup(centres.groupBy("home", "home_slice")).applyInArrow(_nearest_centres(least, overlap), "district long, key long, unit array<double>, copies long, cell long")
        named = dealt.withColumn("district", F.when(F.col("cell") >= 0, F.xxhash64("district", "cell")).otherwise(F.col("district")))
        members = stored(members.join(sizes, "district", "left_anti").unionByName(named), "vector-districts")
    members = members.drop("cell")
    if not split:
        return members.withColumn("districts", F.array("district"))
    return members.join(members.groupBy("key").agg(F.collect_set("district").alias("districts")), "key")


def _pruned_links(units: np.ndarray, pick: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each vector of a shard. A candidate goes if a neighbour
    already chosen is nearer to it than the vector itself, by ``ALPHA``."""
    count = len(units)
    near = min(NEAREST + 1, count)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, count, GRAPH_BATCH):
        distance = 1 - units[at : at + GRAPH_BATCH] @ units.T
        rows = np.arange(len(distance))
        candidates = np.hstack([np.argpartition(distance, near - 1, axis=1)[:, :near], pick.integers(0, count, (len(rows), FAR))])
        away = np.take_along_axis(distance, candidates, 1)
        order = np.argsort(away, axis=1, kind="stable")
        candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
        vectors = units[candidates]
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        left = candidates != (rows + at)[:, None]
        for _ in range(DEGREE):
            first = left.argmax(1)
            some = left[rows, first]
            found.append((rows[some] + at, candidates[rows, first][some]))
            left &= ALPHA * between[rows, first] > away
            left[rows, first] = False
            left &= candidates != candidates[rows, first][:, None]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def united_graph(units: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The neighbours of all vectors end to end, where those of each begin, and
    the medoids of the shards."""
    count = len(units)
    pick = np.random.default_rng(count)
    centres = units[pick.choice(count, -(-count // SHARD_ROWS), replace=False)]
    shards = np.argsort(-(units @ centres.T), axis=1, kind="stable")[:, :overlap]
    codes, medoids = [], []
    for shard in range(len(centres)):
        members = np.flatnonzero((shards == shard).any(1))
        if len(members):
            medoids.append(members[np.argmax(units[members] @ units[members].mean(0))])
            a, b = (members[x] for x in _pruned_links(units[members], pick))
            codes += [a * count + b, b * count + a]
    node, neighbour = np.divmod(np.unique(np.concatenate(codes)), count)
    return neighbour, np.searchsorted(node, np.arange(count + 1)), np.unique(medoids)


def search_graph(units: np.ndarray, graph: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector within range. ``own`` is each query's place
    in the graph, -1 for none."""
    neighbours, begins, medoids = graph
    seen = np.zeros((len(queries), len(units)), bool)
    beam = np.full((len(queries), BEAM), -1)
    scores, is_open = np.full(beam.shape, -np.inf), np.zeros(beam.shape, bool)

    def meet(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        new = ~seen[query, node]
        query, node = np.divmod(np.unique(query[new] * len(units) + node[new]), len(units))
        seen[query, node] = True
        return query, node, np.einsum("ij,ij->i", queries[query], units[node])

    def beside(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count = begins[node + 1] - begins[node]
        place = np.arange(count.sum()) + np.repeat(begins[node] - np.cumsum(count) + count, count)
        return meet(np.repeat(query, count), neighbours[place])

    everyone, placed = np.arange(len(queries)), np.flatnonzero(own >= 0)
    met = meet(np.concatenate([np.repeat(everyone, len(medoids)), placed]), np.concatenate([np.tile(medoids, len(queries)), own[placed]]))
    close = []
    while True:
        query, node, score = met
        close.append([x[score >= least - RANGE_SLACK] for x in met])
        asking, first, count = np.unique(query, return_index=True, return_counts=True)
        if len(asking):
            row, place = np.repeat(np.arange(len(asking)), count), np.arange(len(query)) - np.repeat(first, count)
            nodes, latest = np.full((len(asking), count.max()), -1), np.full((len(asking), count.max()), -np.inf)
            nodes[row, place], latest[row, place] = node, score
            both = np.hstack([scores[asking], latest])
            order = np.argsort(-both, axis=1, kind="stable")[:, :BEAM]
            scores[asking] = np.take_along_axis(both, order, 1)
            beam[asking] = np.take_along_axis(np.hstack([beam[asking], nodes]), order, 1)
            is_open[asking] = np.take_along_axis(np.hstack([is_open[asking], nodes >= 0]), order, 1)
        going = np.flatnonzero(is_open.any(1))
        if not len(going):
            break
        best = is_open[going].argmax(1)  # the beam is sorted
        is_open[going, best] = False
        met = beside(going, beam[going, best])
    # Spread out from all within range, until nothing new is.
    found = waiting = [np.concatenate(x) for x in zip(*close, strict=True)]
    while len(waiting[0]):
        parts = [beside(waiting[0][n : n + PAIR_BATCH], waiting[1][n : n + PAIR_BATCH]) for n in range(0, len(waiting[0]), PAIR_BATCH)]
        met = [np.concatenate(x) for x in zip(*parts, strict=True)]
        waiting = [x[met[2] >= least - RANGE_SLACK] for x in met]
        found = [np.concatenate(x) for x in zip(found, waiting, strict=True)]
    return found[0][found[2] >= least], found[1][found[2] >= least]


def _found_links(least: float, overlap: int | None) -> Callable[[tuple, pa.Table], pa.Table]:
    def search(group: tuple, rows: pa.Table) -> pa.Table:
        """Counts ``(a, null, links)`` and edges ``(a, b, null)`` of one group."""
        rows = rows.sort_by("key")  # the same graph in every run
        nodes, asked = rows.filter(rows.column("is_node")), rows.filter(rows.column("asks"))
        keys, names, copies = nodes.column("key").to_numpy(), asked.column("key").to_numpy(), nodes.column("copies").to_numpy()
        if not len(keys) or not len(names):
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "links")})
        units, queries = _matrix(nodes.column("unit")), _matrix(asked.column("unit"))
        own = np.searchsorted(keys, names).clip(max=len(keys) - 1)
        own[keys[own] != names] = -1
        graph = united_graph(units, overlap) if overlap else None
        # Two vectors can share several districts; the first one counts their link.
        homes, asked_homes = (t.column("districts").to_pylist() for t in (nodes, asked))
        counts, edges, district = np.zeros(len(names), "i8"), [], group[0].as_py()
        for at in range(0, len(names), QUERY_BATCH):
            part = slice(at, at + QUERY_BATCH)
            query, node = search_graph(units, graph, queries[part], own[part], least) if graph else np.nonzero(queries[part] @ units.T >= least)
            query = query + at
            other = own[query] != node
            query, node = query[other], node[other]
            edges += _spanning(names[query], keys[node])
            mine = np.fromiter((len(asked_homes[q]) == 1 or min(set(asked_homes[q]).intersection(homes[n])) == district for q, n in zip(query.tolist(), node.tolist(), strict=True)), bool, len(query))
            counts += np.bincount(query[mine], weights=copies[node[mine]], minlength=len(names)).astype("i8")
        edges = _spanning(*np.array(edges, "i8").reshape(-1, 2).T)
        linked = np.flatnonzero(counts)
        return pa.table({"a": pa.array([*names[linked], *(e[0] for e in edges)], pa.int64()), "b": pa.array([*[None] * len(linked), *(e[1] for e in edges)], pa.int64()), "links": pa.array([*counts[linked], *[None] * len(edges)], pa.int64())})

    return search


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the edges as connect the same vectors."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = top(x), top(y)
        if p != q:
            root[p] = q
            kept.append((x, y))
    return kept


def find_links(units: DataFrame, least: float, overlap: int | None) -> DataFrame:
    """Search all vectors, or compare all of a label if ``overlap`` is None.
    A district that could not be split is cut into parts, each with its own
    graph, and every part is searched by the vectors of all parts."""
    members = _districts(units, least, overlap)
    parts = members.groupBy("district").agg(F.ceil(F.count("*") / DISTRICT_ROWS).cast("int").alias("parts"))
    members = members.join(parts, "district").withColumn("mine", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    columns = ["key", "unit", "copies", "districts"]
    nodes = members.select("district", F.col("mine").alias("part"), F.explode(every).alias("block"), *columns, F.lit(True).alias("is_node"), "mine")
    nodes = nodes.withColumn("asks", F.col("block") == F.col("mine")).drop("mine")
    others = members.where("parts > 1").select("district", F.explode(F.array_except(every, F.array("mine"))).alias("part"), F.col("mine").alias("block"), *columns, F.lit(False).alias("is_node"), F.lit(True).alias("asks"))
    return stored(nodes.unionByName(others).groupBy("district", "part", "block").applyInArrow(_found_links(least, overlap), "a long, b long, links long"), "vector-links")


def audit_recall(units: DataFrame, links: DataFrame, least: float, rows: int = AUDITED) -> float:
    """The share of a vector's links that was found, on average over those of
    about ``rows`` vectors that have any by a full comparison. 1 if none has."""
    share = rows / max(1, units.count())
    kinds: dict[tuple, tuple[list, list]] = {}
    for row in units.where(_share("key") < share).select("key", "label", "unit").collect():
        keys, vectors = kinds.setdefault((row["label"], len(row["unit"])), ([], []))
        keys.append(row["key"])
        vectors.append(row["unit"])
    asked = {kind: (np.array(keys), np.array(vectors)) for kind, (keys, vectors) in kinds.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {kind: np.zeros(len(keys), "i8") for kind, (keys, _) in asked.items()}
        for batch in batches:
            here: dict[tuple, list[int]] = {}
            for n, kind in enumerate(zip(batch.column("label").to_pylist(), batch.column("unit").value_lengths().to_pylist(), strict=True)):
                here.setdefault(kind, []).append(n)
            for kind in here.keys() & asked.keys():
                there = batch.take(pa.array(here[kind]))
                keys, vectors = asked[kind]
                near = (vectors @ _matrix(there.column("unit")).T >= least) & (keys[:, None] != there.column("key").to_numpy())
                totals[kind] += near @ there.column("copies").to_numpy()
        for kind, links in totals.items():
            yield pa.RecordBatch.from_pydict({"key": pa.array(asked[kind][0]), "links": pa.array(links)})

    there = units.select("key", "label", "unit", "copies").mapInArrow(compare, "key long, links long").groupBy("key").agg(F.sum("links").alias("there")).where("there > 0")
    got = links.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("got"))
    found = there.join(got, "key", "left").agg(F.avg(F.least("there", F.coalesce("got", F.lit(0))) / F.col("there"))).first()[0]
    return 1.0 if found is None else found


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = MIN_COSINE) -> DataFrame:
    """One row for each vector: its id, ``n_links`` (other vectors of its label
    with a cosine of at least ``least``), ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether that is its own).

    Equal vectors are compared once and counted as often as they occur. Vectors
    that are null, empty or zero, or hold a null or non-finite number, and
    vectors without a label link with nothing and are kept. An empty table
    gives an empty result."""
    units = stored(distinct_vectors(vectors, id_col, vector_col, label_col), "distinct-vectors")
    for overlap in (*OVERLAPS, None):
        links = find_links(units, least, overlap)
        if overlap is None or audit_recall(units, links, least) >= TARGET_RECALL:
            break
    counts = links.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    parts = connected_components(links.where("b is not null"), "a", "b").withColumnRenamed("node", "key")
    named = units.select("key", "copies", "first_id").join(counts, "key", "left").join(parts, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least_id = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(least_id, "component").select("key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    rows = vectors.select(F.col(id_col).alias("id"), F.xxhash64(label_col, F.transform(vector_col, lambda x: x.cast("double"))).alias("key"), F.col(label_col).isNotNull().alias("labelled"))
    found = rows.join(classes, (rows["key"] == classes["key"]) & F.col("labelled"), "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every row of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
