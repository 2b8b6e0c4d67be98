"""Titles that the same people finish."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Titles of one viewer that are paired in one place; longer lists are cut into tiles of about this size.
TILE = 256
#: Viewers of more than a tile of titles whose titles are not paired one by one; their common titles are known from a bit per viewer.
HEAVY_VIEWERS = 4
#: Titles and viewers that are scored against each other in one place.
BLOCK_TITLES, BLOCK_VIEWERS = 8192, 100_000
#: Similarities are summed in whole units of 1e-9 and of 1e-18, so scores don't depend on the order of addition.
UNIT = 10**9


def shared_viewers(views: DataFrame, tile: int = TILE) -> DataFrame:
    """Per pair of titles ``a < b`` with a common viewer, the number of these; ``views(user_id, content_id)`` has no repeats.

    Pairs are made viewer by viewer and counted before the shuffle. A long list is cut into tiles,
    and every pair of tiles is a group of its own, so no task pairs all titles of a heavy viewer.
    """
    tiles = views.groupBy("user_id").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    cut = views.join(tiles, "user_id").withColumn("tile", F.pmod(F.xxhash64("content_id"), F.col("tiles")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    cut = cut.select("user_id", "content_id", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    group = ["user_id", "low", "high"]
    left, right = cut.withColumnsRenamed({"content_id": "a", "tile": "tile_a"}), cut.withColumnsRenamed({"content_id": "b", "tile": "tile_b"})
    pairs = left.join(right, group).where("a < b AND (low = high OR tile_a != tile_b)")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared_viewers"))


def _heavy_viewers(finished: DataFrame, tile: int) -> list[str]:
    """The few viewers, if any, with the longest lists of over ``tile`` finished titles."""
    lists = finished.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > tile)
    return [r.user_id for r in lists.orderBy(F.desc("n"), "user_id").limit(HEAVY_VIEWERS).collect()]


def _is_heavy(heavy: list[str]) -> Column:
    return F.coalesce(F.col("user_id").isin(heavy), F.lit(False))


def title_kinds(finished: DataFrame, heavy: list[str]) -> DataFrame:
    """Per title its ``kind``: the number of its viewers, followed by one bit for each heavy viewer.

    Two titles that only heavy viewers share have a similarity that depends on their kinds alone.
    """
    bit = F.lit(0).cast("long")
    for i, user in enumerate(heavy):
        bit = F.when(F.col("user_id") == user, 2**i).otherwise(bit)
    return finished.groupBy("content_id").agg((F.count("*") * 2**HEAVY_VIEWERS + F.sum(bit)).alias("kind"))


def linked_titles(finished: DataFrame, heavy: list[str], tile: int) -> DataFrame:
    """Every ordered pair of titles with a common viewer who isn't heavy: ``content_id, similar_content_id, shared_viewers``."""
    pairs = shared_viewers(finished.where(~_is_heavy(heavy)).select("user_id", "content_id"), tile)
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("p"), "shared_viewers").select(F.col("p.a").alias("content_id"), F.col("p.b").alias("similar_content_id"), "shared_viewers")


def co_watched(engagement: DataFrame, top: int = 10, tile: int = TILE) -> DataFrame:
    """For every title, the ``top`` titles with the most similar sets of viewers who finished them.

    Similarity is the share of viewers of either title who finished both. Ties go to the smaller id.
    Titles that share heavy viewers are compared kind by kind. A title has no better match among
    these than the first ``top`` of them, since further shared viewers only raise a similarity.
    """
    finished = engagement.where("is_completed = 1 AND content_id IS NOT NULL").select("user_id", "content_id").distinct()
    heavy = _heavy_viewers(finished, tile)
    titles = title_kinds(finished, heavy)
    similar = titles.withColumnsRenamed({"content_id": "similar_content_id", "kind": "similar_kind"})
    bits = F.lit(2**HEAVY_VIEWERS - 1)
    in_common = F.bit_count(F.col("kind").bitwiseAND(F.col("similar_kind")).bitwiseAND(bits)).cast("long")
    either = F.shiftright("kind", HEAVY_VIEWERS) + F.shiftright("similar_kind", HEAVY_VIEWERS) - F.col("shared_viewers")
    similarity = F.col("shared_viewers") / either

    pairs = linked_titles(finished, heavy, tile).join(titles, "content_id").join(similar, "similar_content_id")
    found = pairs.withColumn("shared_viewers", F.col("shared_viewers") + in_common).withColumn("similarity", similarity)
    columns = ["content_id", "similar_content_id", "shared_viewers", "similarity"]
    if heavy:
        # One more than wanted, as a title may come first among those like itself.
        first = Window.partitionBy("similar_kind").orderBy("similar_content_id")
        similar = similar.withColumn("n", F.row_number().over(first)).where(F.col("n") <= top + 1).drop("n")
        kinds = titles.select("kind").distinct().crossJoin(similar).withColumn("shared_viewers", in_common).where("shared_viewers > 0")
        best = Window.partitionBy("kind").orderBy(F.desc("similarity"), "similar_content_id")
        kinds = kinds.withColumn("similarity", similarity).withColumn("n", F.row_number().over(best)).where(F.col("n") <= top + 1)
        by_kind = titles.join(kinds, "kind").where("content_id != similar_content_id").select(columns)
        found = found.select(columns).unionByName(by_kind.join(pairs, ["content_id", "similar_content_id"], "left_anti"))
    order = Window.partitionBy("content_id").orderBy(F.desc("similarity"), "similar_content_id")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).select(
        "content_id", "position", "similar_content_id", "shared_viewers", "similarity"
    )


def _units(shared: np.ndarray, either: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``shared / either`` in whole units of 1e-9, and the rest of it in units of 1e-18."""
    whole, rest = np.divmod(shared * UNIT, either)
    return whole.astype(float), ((rest * UNIT + either // 2) // either).astype(float)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists in one array, and where each list starts and ends in it."""
    chunks = column.combine_chunks()
    lists = chunks if isinstance(chunks, pa.Array) else pa.concat_arrays(chunks.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])


def _best_of_block(blocks: int, top: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Scores some viewers against the titles of one block and keeps each viewer's ``top``.

    What heavy viewers add to the similarity of two titles is summed per kind of title; what other
    shared viewers add to that comes from the links between titles.
    """
    bits = np.array([i.bit_count() for i in range(2**HEAVY_VIEWERS)])

    def heavy_in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return bits[a & b & (2**HEAVY_VIEWERS - 1)]

    def best(key: tuple, viewers: pa.Table, titles: pa.Table) -> pa.Table:
        titles = titles.sort_by("title")
        size = titles.num_rows
        seen, seen_ends = _lists(viewers["titles"])
        kinds, _ = _lists(viewers["kinds"])
        finished, first = np.unique(seen[kinds > 0], return_index=True)
        if not size or not len(finished):
            return pa.table({"user_id": pa.array([], pa.string()), "content_id": pa.array([], pa.string()), "score": pa.array([], pa.float64())})
        finished_kinds = kinds[kinds > 0][first]
        kind, kind_of = np.unique(titles["kind"].to_numpy(), return_inverse=True)

        others, ends = _lists(titles["others"])
        shared, _ = _lists(titles["shared"])
        place, source = np.repeat(np.arange(size), np.diff(ends)), np.minimum(np.searchsorted(finished, others), len(finished) - 1)
        used = np.flatnonzero(finished[source] == others)
        used = used[np.argsort(source[used], kind="stable")]
        place, source, shared = place[used], source[used], shared[used].astype(np.int64)
        a, b = finished_kinds[source], kind[kind_of[place]]
        heavy, viewers_of_both = heavy_in_common(a, b), (a >> HEAVY_VIEWERS) + (b >> HEAVY_VIEWERS)
        known, full = _units(heavy, viewers_of_both - heavy), _units(heavy + shared, viewers_of_both - heavy - shared)
        whole, rest = full[0] - known[0], full[1] - known[1]
        starts = np.searchsorted(source, np.arange(len(finished) + 1))

        offered = titles["offered"].to_numpy()
        found_viewers, found_titles, found_scores = [], [], []
        for viewer in range(viewers.num_rows):
            own = slice(seen_ends[viewer], seen_ends[viewer + 1])
            done = kinds[own] > 0
            links = [slice(starts[i], starts[i + 1]) for i in np.searchsorted(finished, seen[own][done])]
            if not links:
                continue
            at = np.concatenate([place[x] for x in links])
            units = np.bincount(at, np.concatenate([whole[x] for x in links]), size)
            parts = np.bincount(at, np.concatenate([rest[x] for x in links]), size)
            mine, times = np.unique(kinds[own][done & (kinds[own] & (2**HEAVY_VIEWERS - 1) > 0)], return_counts=True)
            if len(mine):
                heavy = heavy_in_common(mine[:, None], kind)
                by_kind = _units(heavy, (mine[:, None] >> HEAVY_VIEWERS) + (kind >> HEAVY_VIEWERS) - heavy)
                units = units + (times @ by_kind[0])[kind_of]
                parts = parts + (times @ by_kind[1])[kind_of]
            score = units + np.floor((parts + UNIT // 2) / UNIT)
            score[~offered] = 0
            score[seen[own][seen[own] % blocks == key[1].as_py()] // blocks] = 0
            found = np.flatnonzero(score > 0)
            if len(found) > top:
                found = found[score[found] >= np.partition(score[found], -top)[-top]]
            found = found[np.argsort(-score[found], kind="stable")[:top]]
            found_viewers.append(np.full(len(found), viewer))
            found_titles.append(found)
            found_scores.append(score[found] / UNIT)
        rows = [np.concatenate([np.empty(0, t), *x]) for x, t in ((found_viewers, int), (found_titles, int), (found_scores, float))]
        return pa.table({"user_id": viewers["user_id"].take(pa.array(rows[0])), "content_id": titles["content_id"].take(pa.array(rows[1])), "score": rows[2]})

    return best


def recommend(engagement: DataFrame, content: DataFrame, top: int = 10, tile: int = TILE, block_titles: int = BLOCK_TITLES) -> DataFrame:
    """For every viewer, the ``top`` titles of ``content`` they haven't watched, best score first.

    A title's score is the sum of its similarities to the titles the viewer finished, as in
    :func:`co_watched`. Ties go to the smaller id. Nearly every viewer has nearly every title as
    a candidate, so scores are made block by block, and only each block's best ones are shuffled.
    """
    seen = engagement.where("content_id IS NOT NULL").groupBy("user_id", "content_id").agg(F.max("is_completed").alias("finished"))
    finished = seen.where("finished = 1")
    heavy = _heavy_viewers(finished, tile)
    n_titles, n_viewers = finished.agg(F.approx_count_distinct("content_id"), F.approx_count_distinct("user_id")).first()
    blocks, crowds = max(4, -(-n_titles // block_titles)), max(2, -(-n_viewers // BLOCK_VIEWERS))

    # Within a block, titles are numbered in the order of their ids.
    block = F.pmod(F.xxhash64("content_id"), F.lit(blocks))
    titles = title_kinds(finished, heavy).withColumn("block", block)
    number = F.row_number().over(Window.partitionBy("block").orderBy("content_id")) - 1
    titles = titles.withColumn("title", number * F.lit(blocks) + F.col("block"))

    watched = seen.join(titles, "content_id").select("user_id", "title", F.when(F.col("finished") == 1, F.col("kind")).otherwise(0).alias("kind"))
    done = watched.where("kind > 0").select("user_id", F.col("title").alias("content_id"))
    links = linked_titles(done, heavy, tile).groupBy(F.col("content_id").alias("title")).agg(
        F.collect_list(F.struct("similar_content_id", F.col("shared_viewers").cast("int").alias("n"))).alias("links")
    )
    offered = content.select("content_id", F.lit(True).alias("offered")).distinct()
    scored = titles.join(offered, "content_id", "left").join(links, "title", "left").select(
        F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))).alias("crowd"), "block", "title", "content_id", "kind",
        F.coalesce("offered", F.lit(False)).alias("offered"), F.col("links.similar_content_id").alias("others"), F.col("links.n").alias("shared"),
    )
    viewers = watched.groupBy("user_id").agg(F.collect_list(F.struct("title", "kind")).alias("seen")).select(
        F.pmod(F.xxhash64("user_id"), F.lit(crowds)).cast("int").alias("crowd"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        "user_id", F.col("seen.title").alias("titles"), F.col("seen.kind").alias("kinds"),
    )
    best = viewers.groupBy("crowd", "block").cogroup(scored.groupBy("crowd", "block")).applyInArrow(
        _best_of_block(blocks, top), "user_id string, content_id string, score double"
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "content_id")
    return best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).select("user_id", "position", "content_id", "score")
