"""Near-duplicate vectors by range search in a pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.llm.components import connected_components
from crowdflow.llm.scratch import stored

SHARD = 2000
CENTRES = 1024
ALONE = 0.95
CLUSTER = ["label", "length", "cell"]
NEAREST, RANDOM, DEGREE = 48, 16, 24
BEAM = 16
ALPHA = 1.44  # on squared distances
PAIRS = 100_000
AUDITED = 256
LINKED = 200
MOST_AUDITED = 65_536


def pruned_graph(unit: np.ndarray, seed: int = 0) -> np.ndarray:
    """Neighbours of each row, filled up with -1: at most ``DEGREE`` of its own and as many that chose it.

    Candidates are the nearest rows and some random ones. The closest candidate is kept, and with it go all
    that are much closer to it than to the row itself; so a few links lead in every direction.
    """
    n = len(unit)
    near = (unit @ unit.T).astype(np.float32)
    np.fill_diagonal(near, -2)
    k = min(NEAREST, n - 1)
    if k < 1:
        return np.full((n, 1), -1)
    drawn = np.random.default_rng(seed).integers(0, n, (n, RANDOM))
    pool = np.concatenate([np.argpartition(-near, k - 1, axis=1)[:, :k], drawn], axis=1)
    rows = np.arange(n)[:, None]
    pool = np.take_along_axis(pool, np.argsort(-near[rows, pool], axis=1), axis=1)
    away, alive = 1 - near[rows, pool], pool != rows
    links = np.full((n, 2 * DEGREE), -1)
    for i in range(DEGREE):
        first = alive.argmax(1)
        some = alive[rows[:, 0], first]
        chosen = np.where(some, pool[rows[:, 0], first], -1)
        links[:, i] = chosen
        alive &= ALPHA * (1 - near[chosen[:, None], pool]) > away
        alive[rows[:, 0], first] = False
    source, place = np.nonzero(links[:, :DEGREE] >= 0)
    target = links[source, place]
    order = np.lexsort((-near[source, target], target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = rank < DEGREE
    links[target[back], DEGREE + rank[back]] = source[back]
    return links


def medoids(nodes: np.ndarray, most: int) -> np.ndarray:
    """The row nearest to the middle, then again and again the row farthest from those chosen."""
    chosen = [int((nodes @ nodes.mean(0)).argmax())]
    near = nodes @ nodes[chosen[0]]
    while len(chosen) < most and near.min() < 0.9:
        chosen.append(int(near.argmin()))
        near = np.maximum(near, nodes @ nodes[chosen[-1]])
    return np.array(chosen)


def range_search(nodes: np.ndarray, links: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which nodes lie within ``least`` cosine of each query (queries x nodes), its closest node, and that one's cosine.

    A greedy search with a beam walks from medoids towards each query, and from the query itself if it is a node:
    ``own`` is its place among them or -1. Then the range is expanded: every node found in range has its neighbours
    looked at too, until no new one is in range. A query with more such links than there are nodes is compared with
    all nodes instead. Every pair counted was compared. A query is not its own closest node.
    """
    q, n = len(queries), len(nodes)
    seen, hits = np.zeros((q, n), bool), np.zeros((q, n), bool)
    rows = np.arange(q)

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = [np.einsum("ij,ij->i", queries[a[i:i + PAIRS]], nodes[b[i:i + PAIRS]]) for i in range(0, len(a), PAIRS)]
        score = np.concatenate(parts) if parts else np.zeros(0)
        seen[a, b] = True
        hits[a[score >= least], b[score >= least]] = True
        return score

    starts = medoids(nodes, BEAM - 1)
    beam = np.full((q, BEAM), -1)
    score = np.full((q, BEAM), -3.0)
    beam[:, :len(starts)] = starts
    score[:, :len(starts)] = compare(np.repeat(rows, len(starts)), np.tile(starts, q)).reshape(q, -1)
    other = (own >= 0) & ~np.isin(own, starts)
    beam[other, -1] = own[other]
    score[other, -1] = compare(rows[other], own[other])
    done = beam < 0
    while len(active := np.nonzero(~done.all(1))[0]):
        best = np.where(done[active], -4, score[active]).argmax(1)
        done[active, best] = True
        near = links[beam[active, best]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        at, place = np.nonzero(fresh)
        found = np.full(near.shape, -3.0)
        found[at, place] = compare(active[at], near[at, place])
        all_ids = np.concatenate([beam[active], np.where(fresh, near, -1)], axis=1)
        all_scores = np.concatenate([score[active], found], axis=1)
        all_done = np.concatenate([done[active], ~fresh], axis=1)
        top = np.argpartition(-all_scores, BEAM - 1, axis=1)[:, :BEAM]
        beam[active], score[active], done[active] = (np.take_along_axis(x, top, 1) for x in (all_ids, all_scores, all_done))
    score[(beam == own[:, None]) | (beam < 0)] = -3
    best = score.argmax(1)
    closest, cosine = np.where(score[rows, best] > -3, beam[rows, best], -1), score[rows, best]

    frontier = hits.copy()
    while frontier.any():
        many = frontier.any(1) & (hits.sum(1) * links.shape[1] > n)
        hits[many] = queries[many] @ nodes.T >= least
        seen[many] = True
        frontier[many] = False
        before = hits.copy()
        at, node = np.nonzero(frontier)
        for i in range(0, len(at), PAIRS):
            a = np.repeat(at[i:i + PAIRS], links.shape[1])
            b = links[node[i:i + PAIRS]].ravel()
            ok = b >= 0
            a, b = a[ok], b[ok]
            new = np.unique(a[~seen[a, b]] * n + b[~seen[a, b]])
            compare(new // n, new % n)
        frontier = hits & ~before
    return hits, closest, cosine


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links ``a[i]``-``b[i]`` connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components_of_roots(found: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``found(id, root)``, where each task named the smallest node it linked an id to.

    Most ids have one root and are no root themselves. They take its component, so only links between roots are contracted.
    A root that no other root is linked to may have no row: it is its own component.
    """
    pairs = stored(found.distinct(), "roots")
    low = stored(pairs.groupBy("id").agg(F.min("root").alias("low")), "lowest-roots")
    roots = pairs.select(F.col("root").alias("id")).distinct()
    between = pairs.join(low, "id").where("root <> low").select(F.col("root").alias("a"), F.col("low").alias("b"))
    edges = between.union(low.join(roots, "id", "left_semi").select("id", "low"))
    named = connected_components(edges)
    others = low.join(named.withColumnRenamed("id", "low"), "low", "left")
    return others.select("id", F.coalesce("component", "low").alias("component")).union(named).distinct()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, v)`` of the vectors that can be compared, in double precision."""
    v = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # turns -0.0 into 0.0
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), "label", v.alias("v")).where("label is not null and v is not null")
            .where(~F.coalesce(bad, F.lit(True)) & F.exists("v", lambda x: x != 0)))


def clustered(groups: DataFrame, overlap: int | None, shard: int) -> DataFrame:
    """``groups(id, copies, label, v, norm)`` as unit vectors in overlapping clusters of about ``shard`` rows.

    A vector has one row for each of its clusters, whose numbers are in ``home``. Clusters that are too large are split
    around centres sampled from them, again and again: each vector goes to the ``overlap`` nearest centres, or to the
    nearest alone if it almost equals that. A part with over half the rows of what was split is a dense group of near
    copies and stays whole, and so does each label if ``overlap`` is None.
    """
    label = groups.schema["label"].dataType.simpleString()
    rows = groups.select("id", "copies", "label", F.size("v").alias("length"), F.lit(0).cast("long").alias("cell"),
                         F.lit(None).cast("long").alias("within"), F.transform("v", lambda x: x / F.col("norm")).alias("v"))

    def centres(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        kept: list[np.ndarray] = []
        for v in sample.sort_values("id")["v"]:
            if len(kept) < min(CENTRES, 3 + 2 * key[3] / shard) and all(v @ p < 0.8 for p in kept):
                kept.append(v)
        return pd.DataFrame({"label": key[0], "length": key[1], "cell": key[2], "rows": key[3], "centre": kept})

    def assign(key: tuple, part: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        if chosen.empty or part.empty:
            return part.assign(child=0)
        near = np.stack(part["v"].tolist()) @ np.stack(chosen["centre"].tolist()).T
        top = np.argsort(-near, axis=1)[:, :min(overlap, max(1, near.shape[1] - 1))]
        goes = np.take_along_axis(near, top[:, :1], 1) < ALONE
        at, place = np.nonzero(goes | (np.arange(top.shape[1]) == 0))
        return part.iloc[at].assign(child=top[at, place])

    finished = []
    while overlap:
        sizes = rows.groupBy(*CLUSTER).agg(F.count("*").alias("rows"), F.max("within").alias("within"))
        large = stored(sizes.where((F.col("rows") > 1.5 * shard) & (F.col("within").isNull() | (F.col("rows") <= F.col("within") / 2)))
                       .drop("within").withColumn("parts", F.ceil(F.col("rows") / (8 * shard)).cast("int")), "large-clusters")
        if large.isEmpty():
            break
        finished.append(rows.join(large, CLUSTER, "left_anti"))
        split = rows.join(large, CLUSTER).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        chance = F.least(F.lit(8 / shard), F.lit(4.0 * CENTRES) / F.col("rows"))
        sample = split.where(F.pmod(F.xxhash64("id", "cell", F.lit(7)), F.lit(1_000_003)) / 1_000_003 < chance)
        around = sample.select("id", *CLUSTER, "rows", "v").groupBy(*CLUSTER, "rows").applyInPandas(
            centres, f"label {label}, length int, cell long, rows long, centre array<double>")
        around = around.join(large.drop("rows"), CLUSTER).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        key = [*CLUSTER, "part"]
        moved = split.select("id", "copies", *key, "rows", "v").groupBy(*key).cogroup(around.select(*key, "centre").groupBy(*key)).applyInPandas(
            assign, f"id long, copies long, label {label}, length int, cell long, part int, rows long, v array<double>, child long")
        rows = stored(moved.select("id", "copies", "label", "length", F.xxhash64("cell", "child").alias("cell"),
                                   F.col("rows").alias("within"), "v"), "split-clusters")
    placed = reduce(DataFrame.unionByName, [*finished, rows]).drop("within")
    homes = placed.groupBy("id").agg(F.sort_array(F.collect_set("cell")).alias("home"))
    return stored(placed.join(homes, "id"), "clustered-vectors")


def cells_of(lists: pd.Series, cells: np.ndarray) -> np.ndarray:
    """Which of the sorted ``cells`` each list holds, as a table of zeros and ones."""
    table = np.zeros((len(lists), len(cells)), np.float32)
    table[np.repeat(np.arange(len(lists)), lists.map(len)), np.searchsorted(cells, np.concatenate(lists.tolist()))] = 1
    return table


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, overlap: int | None = 2,
                           shard: int = SHARD) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors with equal labels are linked where a search finds a cosine of at least ``least``, in double precision.
    n_links counts a vector's links, component_id is the smallest vec_id reachable over them. Vectors that are null,
    zero or hold a null or non-finite number, and those without a label or of another length, link with nothing.

    A neighbour graph is built in each of the overlapping clusters, and the links of all clusters are united. Every
    vector first searches its own clusters. Where a link leads out of a cluster, the search goes on in the next round in
    the clusters it leads to: those of every vector found in range, and those of the closest vector as long as it comes
    closer. A vector that was found is also sent to the clusters of the one that found it, so both count their link.
    Dense clusters are searched in blocks of about ``shard`` rows, so a large group of near copies spreads over many
    tasks and loses no link. Exact copies are one node.
    If ``overlap`` is None, all vectors with equal labels are compared, which finds every link at a quadratic cost.
    """
    usable = stored(usable_vectors(vectors).select("vec_id", "label", "v", F.xxhash64("v").alias("a"),
                                                   F.xxhash64(F.lit(1), "v").alias("b")), "vectors")
    groups = usable.groupBy("label", "v", "a", "b").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    # Stored with its norm: Spark would else work it out again for each number of the vector that is divided by it.
    groups = stored(groups.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))), "distinct-vectors")
    placed = clustered(groups, overlap, shard)
    blocks = stored(placed.groupBy(*CLUSTER).agg(F.ceil(F.count("*") / (1.5 * shard)).cast("int").alias("blocks")), "cluster-blocks")
    nodes = placed.join(blocks, CLUSTER).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy()
        links = pruned_graph(np.stack(frame["v"].tolist()))
        return pd.DataFrame({"id": ids, "near": [ids[x[x >= 0]] for x in links]})

    if overlap:
        graph = nodes.groupBy(*CLUSTER, "block").applyInPandas(build, "id long, near array<long>")
        graph = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        nodes = nodes.join(graph, "id")
    else:
        nodes = nodes.withColumn("near", F.array().cast("array<long>"))
    nodes = stored(nodes, "vector-graph")

    def search(key: tuple, frame: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if frame.empty or asking.empty:
            return pd.DataFrame({"id": [], "links": [], "root": [], "closest": [], "onward": pd.Series([], dtype=object)})
        frame = frame.sort_values("id", ignore_index=True)
        ids, own = frame["id"].to_numpy(), asking["id"].to_numpy()
        unit, queries = np.stack(frame["v"].tolist()), np.stack(asking["v"].tolist())

        def places(x: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(ids, x), len(ids) - 1)
            return np.where(ids[at] == x, at, -1)

        itself = places(own)
        closest, cosine = np.full(len(own), -1), np.full(len(own), -3.0)
        if overlap:
            near = [at[at >= 0] for at in map(places, frame["near"])]
            links = np.full((len(ids), max(1, *map(len, near))), -1)
            for i, at in enumerate(near):
                links[i, :len(at)] = at
            hits, closest, cosine = range_search(unit, links, queries, itself, least)
        else:
            hits = queries @ unit.T >= least
        both = np.nonzero(itself >= 0)[0]
        mutual = hits[np.ix_(both, itself[both])]
        hits[np.ix_(both, itself[both])] = mutual | mutual.T
        hits[both, itself[both]] = False

        cells = np.unique(np.concatenate([*frame["home"], *asking["home"], *asking["before"], *asking["now"]]))
        home, asker_home = cells_of(frame["home"], cells), cells_of(asking["home"], cells)
        before, now = cells_of(asking["before"], cells), cells_of(asking["now"], cells)
        # A vector may meet another in several clusters; only the first of them counts their link.
        earlier = before + now * (cells < key[2])
        first = hits & (earlier @ home.T == 0)
        counts = first @ frame["copies"].to_numpy()
        wide = hits.astype(np.float32)
        leads = wide @ home
        closer = cosine > asking["closest"].to_numpy()
        leads[closer] += home[closest[closer]]
        leads[before + now > 0] = 0
        calls = wide.T @ asker_home
        calls[home > 0] = 0

        every = np.unique(np.concatenate([ids, own]))
        a, b = np.nonzero(hits)
        roots = every[smallest_linked(np.searchsorted(every, own)[a], np.searchsorted(every, ids)[b], len(every))]
        asked = pd.DataFrame({"id": own, "links": counts, "root": roots[np.searchsorted(every, own)], "closest": cosine,
                              "onward": [cells[x > 0] for x in leads]})
        called = pd.DataFrame({"id": ids, "links": 0, "root": roots[np.searchsorted(every, ids)], "closest": -3.0,
                               "onward": [cells[x > 0] for x in calls]})
        out = pd.concat([asked, called], ignore_index=True)
        return out[(out["links"] > 0) | (out["root"] != out["id"]) | (out["onward"].map(len) > 0)]

    none = F.array().cast("array<long>")
    visits = placed.select("id", *CLUSTER, "v", "home", none.alias("before"), F.col("home").alias("now"), F.lit(-3.0).alias("closest"))
    homes = placed.where(F.col("cell") == F.col("home")[0]).select("id", "label", "length", "v", "home")
    visited, rounds = [homes.select("id", F.col("home").alias("now"))], []
    key = [*CLUSTER, "block", "part"]
    while not visits.isEmpty():
        parts = visits.groupBy(*CLUSTER).agg(F.ceil(F.count("*") / (1.5 * shard)).cast("int").alias("parts"))
        sizes = stored(parts.join(blocks, CLUSTER), "visited-clusters")
        at = nodes.join(sizes, CLUSTER).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        asking = (visits.join(sizes, CLUSTER).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        found = at.select(*key, "id", "copies", "v", "home", "near").groupBy(*key).cogroup(
            asking.select(*key, "id", "v", "home", "before", "now", "closest").groupBy(*key)).applyInPandas(
            search, "id long, links long, root long, closest double, onward array<long>")
        rounds.append(stored(found, "vector-links"))
        onward = rounds[-1].groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("onward"))).alias("onward"),
                                              F.max("closest").alias("closest")).where(F.size("onward") > 0)
        earlier = reduce(DataFrame.union, visited).join(onward.select("id"), "id", "left_semi")
        earlier = earlier.groupBy("id").agg(F.flatten(F.collect_list("now")).alias("before"))
        moves = onward.join(earlier, "id").select("id", "before", F.array_except("onward", "before").alias("now"), "closest")
        moves = stored(moves.where(F.size("now") > 0), "vector-moves")
        visited.append(moves.select("id", "now"))
        visits = homes.join(moves, "id").withColumn("cell", F.explode("now"))

    found = reduce(DataFrame.union, rounds) if rounds else usable.selectExpr("vec_id id", "0L links", "vec_id root")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = components_of_roots(found.where("id <> root").select("id", "root"))
    named = (groups.select("id", "label", "a", "b", "copies").join(totals, "id", "left").join(parts, "id", "left")
             .select("label", "a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = usable.select("vec_id", "label", "a", "b").join(named, ["label", "a", "b"]).select(
        F.col("vec_id").alias("_id"), "n_links", "component_id").groupBy("_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = vectors.select(F.col("vec_id").cast("long"))
    return every.join(linked, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def audit_links(vectors: DataFrame, result: DataFrame, least: float = 0.93, linked: int = LINKED, most: int = MOST_AUDITED) -> float | None:
    """The mean share of a vector's true links that ``result`` counts; None if no vector compared has a link.

    A random sample of about ``AUDITED`` vectors is compared with all others, then one four times as large, until
    ``linked`` vectors with true links were among them, or all vectors, or about ``most``. Those with true links weigh the
    same each, so a large group of near copies does not hide what small groups lose.
    """
    usable = usable_vectors(vectors)
    total = max(1, usable.count())
    size = AUDITED
    while True:
        chosen = usable.where(F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(1_000_003)) / 1_000_003 < size / total)
        rows = chosen.join(result.select("vec_id", "n_links"), "vec_id").collect()
        true = _true_links(usable, [(r.vec_id, r.label, np.array(r.v) / np.linalg.norm(r.v)) for r in rows], least)
        shares = [min(r.n_links / true[r.vec_id], 1.0) for r in rows if true.get(r.vec_id)]
        if len(shares) >= linked or size >= min(total, most):
            return sum(shares) / len(shares) if shares else None
        size *= 4


def _true_links(usable: DataFrame, queries: list[tuple], least: float) -> dict[int, int]:
    """How many other vectors lie in range of each query ``(vec_id, label, unit vector)``, by comparing all."""
    groups: dict[tuple, list] = {}
    for i, label, q in queries:
        groups.setdefault((label, len(q)), []).append((i, q))
    asked = {k: (np.array([i for i, _ in g]), np.stack([q for _, q in g])) for k, g in groups.items()}

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, part in frame.groupby(["label", frame["v"].map(len)]):
                if key not in asked:
                    continue
                ids, units = part["vec_id"].to_numpy(), np.stack([v / np.linalg.norm(v) for v in part["v"]])
                for i in range(0, len(asked[key][0]), 1000):
                    own, q = (x[i:i + 1000] for x in asked[key])
                    near = (q @ units.T >= least) & (own[:, None] != ids)
                    yield pd.DataFrame({"vec_id": own, "links": near.sum(1)})

    counted = usable.mapInPandas(compare, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    return {r.vec_id: r.links for r in counted.collect()}


def audited_near_duplicates(vectors: DataFrame, least: float = 0.93, recall: float = 0.98) -> DataFrame:
    """As ``near_duplicate_vectors``, searched again in twice as many clusters while the audit finds less than ``recall``.

    If eight clusters a vector are not enough, all vectors with equal labels are compared. The recall is null if the audit met no link.
    """
    for overlap in (2, 4, 8, None):
        result = stored(near_duplicate_vectors(vectors, least, overlap), "near-duplicate-vectors")
        found = audit_links(vectors, result, least)
        if found is None or found >= recall:
            break
    return result.withColumn("audited_recall", F.lit(found).cast("double"))
