"""Near-duplicate vectors through navigable small-world graphs, one per shard.

Each shard holds a graph in layers, every layer a sparser one above the last. A search
walks down the layers and keeps a beam of the nearest vectors seen. Every vector is
searched in every shard, many at once. Beams are widened until an audit against brute
force finds enough of the links, and further where one is full of links.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.staging import staged

DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 16
#: Rows of a shard or of a block of queries at most, about; there are SHARDS shards at least.
SHARD_ROWS = 100_000
SHARDS = 6
QUERY_ROWS = 10_000
#: Queries per block and shard that the audit repeats by brute force, and the share of its
#: links to others that the search must have found for a query, on average.
AUDIT_QUERIES = 500
AUDIT_RECALL = 0.99
#: Queries searched at once, as long as their beams are no wider than the second number; wider
#: ones are searched fewer at a time, so that a large group of near copies takes no more memory.
STEP = 256
STEP_BEAM = 256
#: Single precision is off by less than this.
MARGIN = 1e-4


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class LayeredGraph:
    """Links of up to ``DEGREE`` near but mutually distant neighbours, in layers."""

    def __init__(self, points: np.ndarray, seed: int = 0):
        self.points = points.astype(np.float32)
        chance = np.random.default_rng(seed).random(len(points))
        level = np.floor(-np.log(1 - chance) / np.log(DEGREE)).astype(int)
        self.order = np.argsort(-level, kind="stable")
        self.layers: list[np.ndarray] = []
        for at in range(int(level.max()), -1, -1):
            self.layers.append(np.full((len(points), DEGREE), -1, np.int32))
            self._fill(self.order[: int((level >= at).sum())])

    def _fill(self, nodes: np.ndarray) -> None:
        """Inserts nodes into the last layer in growing batches, each searched at once."""
        done = 0
        while done < len(nodes):
            batch = nodes[done : done + min(max(done, 64), 1024)]
            within = self.points[batch] @ self.points[batch].T
            np.fill_diagonal(within, -2)
            near = np.argsort(-within, axis=1)[:, : DEGREE]
            found, score = batch[near], np.take_along_axis(within, near, 1)
            if done:
                ids, sims = self.search(self.points[batch], BUILD_BEAM)
                found, score = np.concatenate([found, ids], 1), np.concatenate([score, sims], 1)
            links = self.layers[-1]
            links[batch] = self._spread(batch, found, score)
            # Neighbours link back, each choosing anew among its old and new links.
            source, target = np.repeat(batch, DEGREE), links[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            goals, start, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(start, count)
            fresh = np.full((len(goals), min(int(count.max(initial=0)), 2 * DEGREE)), -1)
            fits = place < fresh.shape[1]
            fresh[np.repeat(np.arange(len(goals)), count)[fits], place[fits]] = source[fits]
            for low in range(0, len(goals), STEP):
                goal = goals[low : low + STEP]
                ids = np.concatenate([links[goal], fresh[low : low + STEP]], 1)
                sims = np.einsum("qd,qmd->qm", self.points[goal], self.points[ids])
                links[goal] = self._spread(goal, ids, np.where(ids >= 0, sims, -2))
            done += len(batch)
        self._connect(nodes)

    def _connect(self, nodes: np.ndarray) -> None:
        """Gives islands, which no search could enter, a link from the nearest point outside."""
        while True:
            links, seen = self.layers[-1], np.zeros(len(self.points) + 1, bool)
            front = self.order[:1]
            while len(front):
                seen[front] = True
                front = np.unique(links[front])
                front = front[(front >= 0) & ~seen[front]]
            lost = nodes[~seen[nodes]]
            if not len(lost):
                return
            # One new link per point and round; it opens a whole island.
            near, first = np.unique(self.search(self.points[lost], 8)[0][:, 0], return_index=True)
            bridge = np.full((len(self.points), 1), -1, np.int32)
            bridge[near, 0] = lost[first]
            self.layers[-1] = np.concatenate([links, bridge], 1)

    def _spread(self, nodes: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """For each node its links: those nearer to it than to a better link first, then the nearest."""
        out = np.full((len(nodes), DEGREE), -1, np.int32)
        for low in range(0, len(nodes), STEP):
            part = slice(low, low + STEP)
            order = np.argsort(-sims[part], axis=1, kind="stable")
            near, sim = np.take_along_axis(ids[part], order, 1), np.take_along_axis(sims[part], order, 1)
            same = near[:, :, None] == near[:, None, :]
            valid = (near >= 0) & (sim > -2) & ~np.tril(same, -1).any(2) & (near != nodes[part][:, None])
            among = np.matmul(self.points[near], self.points[near].transpose(0, 2, 1))
            kept = np.zeros(near.shape, bool)
            for j in range(near.shape[1]):
                kept[:, j] = valid[:, j] & ~(kept & (among[:, j] > sim[:, j, None])).any(1)
            rank = np.where(kept, 0, np.where(valid, 1, 2)) * near.shape[1] + np.arange(near.shape[1])
            best = np.argsort(rank, axis=1)[:, :DEGREE]
            chosen = np.where(np.take_along_axis(valid, best, 1), np.take_along_axis(near, best, 1), -1)
            out[part, : chosen.shape[1]] = chosen
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``beam`` nearest points met per query, -1 and -2 for none."""
        ids = np.full((len(queries), beam), -1, np.int32)
        sims = np.full((len(queries), beam), -2, np.float32)
        step = max(1, STEP * STEP_BEAM // max(beam, STEP_BEAM))
        for low in range(0, len(queries), step):
            part = queries[low : low + step].astype(np.float32)
            best = np.full((len(part), 1), self.order[0])
            for links in self.layers[:-1]:
                best = self._walk(links, part, best, 4)[0]
            found = self._walk(self.layers[-1], part, best, beam)
            ids[low : low + step], sims[low : low + step] = found
        return ids, sims

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The beam of each query, best first, once the links of all its points were followed."""
        out_ids, out_sims = np.full((len(queries), beam), -1, np.int32), np.full((len(queries), beam), -2, np.float32)
        ids, sims, spent = out_ids.copy(), out_sims.copy(), np.ones((len(queries), beam), bool)
        # Where a point was met first; the last column stands for missing links.
        met = np.zeros((len(queries), len(self.points) + 1), np.int32)
        met[:, -1] = 1
        active, fresh, ahead = np.arange(len(queries)), start, max(2, beam // 16)
        while True:
            at, place = active[:, None], np.arange(1, fresh.shape[1] + 1)
            new = met[at, fresh] == 0
            met[at, fresh] = place
            new &= met[at, fresh] == place
            sim = np.matmul(self.points[fresh], queries[active][:, :, None])[:, :, 0]
            all_sims = np.concatenate([sims, np.where(new, sim, -2)], 1)
            top = np.argsort(-all_sims, axis=1)[:, :beam]
            sims = np.take_along_axis(all_sims, top, 1)
            ids = np.take_along_axis(np.concatenate([ids, fresh], 1), top, 1)
            spent = np.take_along_axis(np.concatenate([spent, ~new], 1), top, 1)
            done = spent.all(1)
            if done.any():
                out_ids[active[done]], out_sims[active[done]] = np.where(sims[done] > -2, ids[done], -1), sims[done]
                active, ids, sims, spent = (x[~done] for x in (active, ids, sims, spent))
                if not len(active):
                    return out_ids, out_sims
            # The best points whose links were not followed yet; places without one stay idle.
            following = np.argsort(spent, axis=1, kind="stable")[:, :ahead]
            idle = np.take_along_axis(spent, following, 1)
            fresh = links[np.take_along_axis(ids, following, 1)]
            fresh = np.where(idle[:, :, None], -1, fresh).reshape(len(active), -1)
            np.put_along_axis(spent, following, True, 1)


def links_in_shard(graph: LayeredGraph, points: np.ndarray, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) of a cosine of at least ``least``; double precision decides close cases."""
    found = []
    left, width = np.arange(len(queries)), min(beam, len(points))
    while len(left):
        ids, sims = graph.search(queries[left], width)
        # A beam whose last point still is a link may have left out others.
        full = (sims[:, -1] >= least - MARGIN) & (width < len(points))
        row, column = np.nonzero((sims >= least - MARGIN) & ~full[:, None])
        query, point, linked = left[row], ids[row, column], sims[row, column] >= least + MARGIN
        close = np.flatnonzero(~linked)
        linked[close] = np.einsum("nd,nd->n", queries[query[close]], points[point[close]]) >= least
        found.append((query[linked], point[linked]))
        left, width = left[full], min(4 * width, len(points))
    query, point = (np.concatenate(x) for x in zip(*found))
    return query, point


def audited_beam(
    graph: LayeredGraph, points: np.ndarray, queries: np.ndarray, least: float, own: np.ndarray | None = None
) -> int:
    """The first beam with which some of the queries find enough of what brute force finds.

    Each query with links weighs the same, so a large group cannot hide the lost links of
    pairs. ``own`` is each query's place among the points, or -1; links to it do not count."""
    picked = np.linspace(0, len(queries) - 1, min(len(queries), AUDIT_QUERIES)).astype(int)
    own = np.full(len(picked), -1) if own is None else own[picked]
    audited, itself = queries[picked], np.flatnonzero(own >= 0)
    linked = np.concatenate([audited @ points[low : low + QUERY_ROWS].T >= least for low in range(0, len(points), QUERY_ROWS)], 1)
    linked[itself, own[itself]] = False
    truth, beam = linked.sum(1), SEARCH_BEAM
    some = truth > 0
    while some.any() and beam < len(points):
        query, point = links_in_shard(graph, points, audited, least, beam)
        found = np.bincount(query[point != own[query]], minlength=len(picked))
        if (found[some] / truth[some]).mean() >= AUDIT_RECALL:
            break
        beam *= 2
    return beam


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` once the groups of a[i] and b[i] are one; a group's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        label = label.copy()
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: the other vectors within a cosine of ``least``,
    the smallest id reachable by such links, and whether that is the row itself.

    Null and zero vectors, and those with null or non-finite parts, link with nothing, nor do
    vectors of different length. Ids must be unique; other columns are not read."""
    parts = F.col("embedding")
    whole = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(whole & F.exists(parts, lambda x: x != 0)).select("vec_id", "embedding")
    n = usable.count()
    shards, blocks = max(SHARDS, -(-n // SHARD_ROWS)), -(-n // QUERY_ROWS)
    length, place = F.size("embedding").alias("length"), F.xxhash64("vec_id")
    sharded = usable.select("*", length, F.pmod(place, F.lit(shards)).cast("int").alias("shard"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points = unit_rows(rows["embedding"])
        index = pickle.dumps((rows["vec_id"].to_numpy(), points, LayeredGraph(points)), protocol=5)
        return pd.DataFrame({"length": rows["length"].iloc[:1], "shard": rows["shard"].iloc[:1], "index": [index]})

    def search(index: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if index.empty or rows.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        point_ids, points, graph = pickle.loads(index["index"].iat[0])
        queries, n = unit_rows(rows["embedding"]), len(rows)
        own = pd.Index(point_ids).get_indexer(rows["vec_id"])
        beam = audited_beam(graph, points, queries, least, own)
        ids = np.concatenate([rows["vec_id"].to_numpy(), point_ids])
        label, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for low in range(0, n, STEP):
            query, point = links_in_shard(graph, points, queries[low : low + STEP], least, beam)
            query, point = query + low, point + n
            other = ids[query] != ids[point]
            counts += np.bincount(query[other], minlength=len(ids))
            label = joined(label, query, point)
        linked = (ids != ids[label]) | (counts > 0)
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]], "n": counts[linked]})

    # More partitions than groups, and a set number of them, keep small but slow groups apart.
    by_shard, keys = ["length", "shard"], ["length", "shard", "block"]
    graphs = staged(
        sharded.repartition(4 * shards, *by_shard).groupBy(*by_shard)
        .applyInPandas(build, "length int, shard int, index binary"), "vector-graphs"
    )
    block = F.pmod(F.shiftright(place, 20), F.lit(max(blocks, 1))).cast("int").alias("block")
    each_block = F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))).alias("block")
    each_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    tasks = 4 * shards * max(blocks, 1)
    # Each task tells a vector's number of links, and ties it to one vector of its group.
    found = staged(
        graphs.select("*", each_block).repartition(tasks, *keys).groupBy(*keys)
        .cogroup(usable.select("*", length, block, each_shard).repartition(tasks, *keys).groupBy(*keys))
        .applyInPandas(search, "a bigint, b bigint, n bigint"),
        "vector-links",
    )
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    own = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("a"), "left")
        .join(components(found), F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
    )
