"""Near-duplicate embeddings by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components, merge_labels
from marketlake.llm.frames import checkpointed

#: Neighbours that a pass compares each vector with, on either side.
NEIGHBOURS = 256
#: Vectors of one component that a task compares with each other at once.
TILE = 1024
#: The same for vectors in dense places, of which only the links are wanted.
DENSE_TILE = 2048


def passes_needed(n: int, cosine: float, recall: float = 0.999, neighbours: int = NEIGHBOURS) -> int:
    """Passes after which a pair at the given cosine was compared with the given probability, if vectors are spread evenly.

    Random hyperplanes put such a pair on the same side with probability p.
    Sorted by concatenated sides, vectors that agree in the first log2(n /
    neighbours) of them lie within one window."""
    together = (1 - acos(cosine) / pi) ** (max(0.0, log2(max(n, 1) / neighbours)) + 1)
    return max(4, ceil(log(1 - recall) / log(1 - together)))


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, zero-padded to the longest, and their lengths before that."""
    lengths = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=1)))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True), lengths


def _sides(vectors: np.ndarray, turn: int) -> np.ndarray:
    """The sides of 62 random hyperplanes that each vector lies on, the first in the highest bit."""
    planes = np.random.default_rng(turn).normal(size=(vectors.shape[1], 62))
    return (vectors @ planes > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64))


def _window_depths(turn: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Per row of a sorted stretch, how many first sides a vector must share with it to surely lie in its window.

    Undefined where the window reaches beyond the stretch."""
    differ = (side[:-NEIGHBOURS] ^ side[NEIGHBOURS:]).astype(float)
    shared = np.where(turn[:-NEIGHBOURS] == turn[NEIGHBOURS:], 62 - np.frexp(differ)[1], -1) + 1.0
    beyond = np.full(min(NEIGHBOURS, len(side)), np.nan)
    return np.maximum(np.r_[shared, beyond], np.r_[beyond, shared])


def linked_neighbours(vectors: DataFrame, turns: range, cosine: float) -> DataFrame:
    """Links (a, b) that join all pairs found in the passes ``turns``, from (id, vector).

    Further rows, with b null, hold the ``depth`` of each vector's window in a
    pass (see ``_window_depths``): the denser its surroundings, the deeper.

    Each pass sorts all vectors by their hash under its own hyperplanes and
    compares each one with its neighbours in that order.  Tasks take equal
    stretches of the order.  Of the pairs found in a stretch, only links to the
    smallest member of each connected set leave the task."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                unit, _ = _unit(rows["vector"])
                for turn in turns:
                    yield pd.DataFrame({"turn": turn, "side": _sides(unit, turn), "id": rows["id"], "vector": rows["vector"]})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, seen = None, []
        for batch in batches:
            seen.append([batch[c].to_numpy() for c in ("turn", "side", "id")])
            for at in range(0, len(batch), NEIGHBOURS):
                rows = batch.iloc[at : at + NEIGHBOURS]
                rows = rows if kept is None else pd.concat([kept, rows])
                unit, lengths = _unit(rows["vector"])
                ids, turn = rows["id"].to_numpy(), rows["turn"].to_numpy()
                near = (unit @ unit.T >= cosine) & (lengths[:, None] == lengths) & (turn[:, None] == turn)
                a, b = np.nonzero(np.triu(near, 1))
                order = np.argsort(ids, kind="stable")
                place = np.argsort(order)
                labels = merge_labels(np.arange(len(ids)), place[a], place[b])
                linked = np.flatnonzero(labels != np.arange(len(ids)))
                yield pd.DataFrame({"a": ids[order][labels[linked]], "b": ids[order][linked], "depth": np.nan})
                kept = rows.iloc[-NEIGHBOURS:]
        if seen:
            turn, side, ids = map(np.concatenate, zip(*seen, strict=True))
            depth = _window_depths(turn, side)
            known = ~np.isnan(depth)
            yield pd.DataFrame({"a": ids[known], "b": pd.array([None] * known.sum(), "Int64"), "depth": depth[known]})

    kind = vectors.schema["vector"].dataType.simpleString()
    keys = vectors.mapInPandas(hashed, f"turn int, side long, id long, vector {kind}")
    # The id last: equal vectors in a dense group are still dealt to many tasks.
    ordered = keys.repartitionByRange("turn", "side", "id").sortWithinPartitions("turn", "side", "id")
    return ordered.mapInPandas(compared, "a long, b long, depth double")


def linked_in_tiles(vectors: DataFrame, n: int, cosine: float) -> DataFrame:
    """Links (a, b) that join all pairs among the ``n`` rows of (id, vector), each pair compared."""
    tiles = ceil(n / DENSE_TILE)
    tiled = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias("tile"))
    pairs = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        unit, lengths = _unit(rows["vector"])
        ids, tile = rows["id"].to_numpy(), rows["tile"].to_numpy()
        low, high = (np.flatnonzero(tile == rows[c].iloc[0]) for c in ("low", "high"))
        labels = np.arange(len(ids))
        for at in range(0, len(low), NEIGHBOURS):
            some = low[at : at + NEIGHBOURS]
            a, b = np.nonzero((unit[some] @ unit[high].T >= cosine) & (lengths[some, None] == lengths[high]))
            labels = merge_labels(labels, some[a], high[b])
        joined = np.flatnonzero(labels != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[labels[joined]], "b": ids[joined]})

    dealt = pairs.select("id", "vector", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    return dealt.groupBy("low", "high").applyInPandas(linked, "a long, b long")


def linked_vectors(vectors: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Links (a, b) that join each pair at ``cosine`` or above with probability ``recall``, from (id, vector).

    The first passes suffice for vectors that are spread evenly.  Where many lie
    close together, a window covers less of a vector's surroundings.  The depth
    of its windows tells how many passes it needs; vectors that had enough leave,
    as their pairs are found from their side.  The others go through further
    passes, or are all compared with each other once that copies them no more often."""
    n = vectors.count()
    turns, links = range(passes_needed(n, cosine, recall)), []
    still = vectors.withColumns({"passes": F.lit(0).cast("long"), "depths": F.lit(0.0)})
    while n:
        found = checkpointed(linked_neighbours(still.select("id", "vector"), turns, cosine))
        links.append(found.where("b is not null").select("a", "b"))
        measured = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n"), F.sum("depth").alias("d"))
        still = still.join(measured, "id", "left").select(
            "id", "vector", (F.col("passes") + F.coalesce("n", F.lit(0))).alias("passes"), (F.col("depths") + F.coalesce("d", F.lit(0.0))).alias("depths")
        )
        together = F.pow(F.lit(1 - acos(cosine) / pi), F.try_divide("depths", F.col("passes")))
        needed = log(1 - recall) / F.log1p(-F.least(together, F.lit(recall)))
        still = still.withColumn("more", needed - F.col("passes")).where("more is null or more > 0")
        still, before = checkpointed(still), n
        n, more = still.agg(F.count("*"), F.coalesce(F.avg("more"), F.lit(1.0))).first()
        # Passes that hardly settle any vector would not end.
        if n and (n <= DENSE_TILE * max(more, 1) or n > 0.9 * before):
            links.append(linked_in_tiles(still, n, cosine))
            break
        turns = range(turns.stop, turns.stop + ceil(more))
    return reduce(DataFrame.union, links).distinct() if links else vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, n_links) from (id, vector, copies, component): rows linked directly, each copy counted.

    All links lie within components, so members of a component are compared
    with each other, exactly.  Large components are cut into tiles, and each
    pair of tiles is a task of its own; small ones share tiles."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    tiled = members.join(sizes, "component").withColumn("tiles", F.ceil(F.col("size") / TILE).cast("int"))
    total = ceil(members.count() / TILE)
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    share = F.when(F.col("tiles") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(max(total, 1))))
    pairs = tiled.withColumns({"tile": tile, "share": share}).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    low, high = F.least("tile", "other"), F.greatest("tile", "other")

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        unit, lengths = _unit(rows["vector"])
        component, tiles = rows["component"].to_numpy(), rows["tile"].to_numpy()
        near = (unit @ unit.T >= cosine) & (lengths[:, None] == lengths) & (component[:, None] == component)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            near &= tiles[:, None] != tiles
        np.fill_diagonal(near, False)
        return pd.DataFrame({"id": rows["id"], "n": near @ rows["copies"].to_numpy()})

    counted = (
        pairs.select("id", "vector", "copies", "component", "tile", "share", "tiles", low.alias("low"), high.alias("high"))
        .groupBy("share", "tiles", "low", "high")
        .applyInPandas(linked, "id long, n long")
    )
    return counted.groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, recall: float = 0.999
) -> DataFrame:
    """Link vectors of equal length whose cosine, in double precision, is at least ``cosine``.

    Returns one row per row of ``vectors``: the id column, n_links (other rows
    linked directly), component_id (smallest id reachable by links, itself
    included) and kept (whether that is its own id).  A pair is found with
    probability ``recall`` or more; within a component no link is missed.
    Vectors that are null, empty or zero, or hold a null, infinite or undefined
    component, link with nothing.  Equal vectors are compared once.  Ids must be
    integers; rows that repeat one count as copies."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct.withColumn("node", F.monotonically_increasing_id()))
    candidates = distinct.select(F.col("node").alias("id"), "vector")
    links = linked_vectors(candidates, cosine, recall)
    members = checkpointed(distinct.join(connected_components(links), "node"))
    counts = count_links(members.select(F.col("node").alias("id"), "vector", "copies", "component"), cosine)
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = members.select("node", "component").join(smallest, "component").join(counts, F.col("node") == F.col("id"))
    found = distinct.join(labels.select("node", "component_id", "n_links"), "node", "left").select(
        "vector",
        F.coalesce("component_id", "first").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked = rows.where(usable).join(found, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    own = F.col("id").eqNullSafe(F.col("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", own.alias("kept"))
