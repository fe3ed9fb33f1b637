"""Exact search for the vectors with the highest inner products, in M-trees.

With one more component, which gives all vectors the length of the longest one,
a higher inner product with a query means a smaller distance, so that the
triangle inequality can rule vectors out. An M-tree keeps vectors in pages. An
entry of an inner page stands for a page below it and knows how far the vectors
under it lie from it at most; every entry knows its distance to the entry above.
A search opens the page that may hold the nearest vector first, skips entries
by these stored distances before it computes any, and ends when no page left can
improve the result.

Vectors are dealt to trees of bounded size by the nearest of a few pivots. Each
query first searches the tree where it belongs, and then all others with the
score it must beat, in blocks of queries.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType

from marquee.llm.workers import prepare
from marquee.operators.scratch import Scratch

TREE, PAGE, FANOUT = 8000, 256, 32
PIVOTS = 256
BLOCK = 2000
# Rounding error of a distance, in lengths of the longest vector; more than any that occurs.
SLACK = 1e-6


@dataclass
class Page:
    leaf: bool
    vectors: np.ndarray  # one row per entry
    above: np.ndarray    # distance to the entry that stands for this page
    radius: np.ndarray   # farthest vector under an entry; 0 in a leaf
    below: np.ndarray    # page under an entry, or number of the vector in a leaf


def build_tree(vectors: np.ndarray, longest: float) -> list[Page]:
    """Pages of a tree over distinct vectors, the root first; ``longest`` is the greatest squared length there is."""
    level = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
    full = np.column_stack([vectors, level])

    def distances(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * longest - 2 * full[rows] @ full[to].T, 0))

    pages: list[Page] = [None]
    open_pages = [(0, np.arange(len(vectors)), None)]
    while open_pages:
        number, rows, entry = open_pages.pop()
        leaf = len(rows) <= PAGE
        own = rows if leaf else rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]
        above = np.zeros(len(own)) if entry is None else distances(own, np.array([entry]))[:, 0]
        radius, below = np.zeros(len(own)), own
        if not leaf:
            apart = distances(rows, own)
            nearest = apart.argmin(1)
            below = len(pages) + np.arange(len(own))
            pages += [None] * len(own)
            for i in range(len(own)):
                members = nearest == i
                radius[i] = apart[members, i].max(initial=0)
                open_pages.append((int(below[i]), rows[members], own[i]))
        pages[number] = Page(leaf, vectors[own], above, radius, below)
    return pages


def search_tree(pages: list[Page], ids: list[list[int]], longest: float, query: np.ndarray, own_id: int, k: int,
                floor: float = -np.inf) -> list[tuple[int, int]]:
    """The ``k`` highest scores of at least ``floor``, as pairs of score and negative id."""
    total, slack = longest + query @ query, SLACK * np.sqrt(longest)
    best: list[tuple[int, int]] = []
    ahead: list[tuple[float, int, float | None]] = [(0.0, 0, None)]
    while ahead:
        least, number, at = heapq.heappop(ahead)
        reach = np.sqrt(max(total - 2 * floor, 0)) + slack
        if least > reach:
            break
        page = pages[number]
        kept = np.arange(len(page.below)) if at is None else np.flatnonzero(np.abs(at - page.above) <= reach + page.radius)
        products = (page.vectors if len(kept) == len(page.below) else page.vectors[kept]) @ query
        if page.leaf:
            for i in np.argsort(-products, kind="stable"):
                if products[i] < floor:
                    break
                for vec_id in ids[page.below[kept[i]]]:
                    if vec_id != own_id:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(products[i]), -vec_id))
                if len(best) == k:
                    floor = max(floor, best[0][0])
        else:
            far = np.sqrt(np.maximum(total - 2 * products, 0))
            low = np.maximum(far - page.radius[kept], 0)
            for i in np.flatnonzero(low <= reach):
                heapq.heappush(ahead, (low[i], int(page.below[kept[i]]), far[i]))
    return best


def _matrix(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    rows = column.to_pylist()
    return np.array([np.frombuffer(row, kind) for row in rows]) if rows and isinstance(rows[0], bytes) else np.array(rows, kind)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Both tables have an integer ``vec_id`` and an array ``embedding``. Each
    component x counts as ``floor(scale * x)``, so that scores are whole
    numbers; they are exact below 2^53. Ranks start at 1, ties go to the smaller
    ``vec_id``, and a query is not compared with its own id. There are fewer rows
    for a query if there are fewer other vectors.

    Vectors that are NULL or hold NULL, NaN or infinite components take no part,
    nor do rows with a NULL id. Where vectors differ in length, missing
    components count as 0. Repeated rows count once; other columns are ignored.
    """
    spark = vectors.sparkSession
    prepare(spark)
    scratch = Scratch(spark, "nearest")

    def whole(rows: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).distinct()

    # Of equal vectors, no query needs more than the first k ids, and one more in place of its own.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = scratch.save(whole(vectors).withColumn("place", first).where(F.col("place") <= k + 1)
                         .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = scratch.save(whole(queries).withColumnRenamed("vec_id", "query_id"), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, size, longest = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(squares), F.lit(0.0))).first()
    n_queries = asked.count()

    def fitted(column: str) -> Column:
        return F.slice(F.concat(column, F.array_repeat(F.lit(0).cast("long"), size)), 1, size)

    nodes, asked = nodes.withColumn("vector", fitted("vector")), asked.withColumn("vector", fitted("vector"))
    picked = nodes.orderBy(F.xxhash64("vector"), "vector").limit(max(1, min(PIVOTS, -(-n // TREE)))).collect()
    pivots = np.array([row["vector"] for row in picked], np.float64).reshape(len(picked), size)

    @F.arrow_udf(IntegerType())
    def nearest_pivot(vector: pa.Array) -> pa.Array:
        if not len(pivots):
            return pa.array([0] * len(vector), pa.int32())
        rows = np.array(vector.to_pylist(), np.float64).reshape(len(vector), size)
        return pa.array(((pivots**2).sum(1) - 2 * rows @ pivots.T).argmin(1), pa.int32())

    placed = scratch.save(nodes.withColumn("pivot", nearest_pivot("vector")), "placed")
    counts = dict(placed.groupBy("pivot").count().collect())
    parts = [-(-counts.get(i, 0) // TREE) or 1 for i in range(max(1, len(pivots)))]
    starts = np.cumsum([0, *parts]).tolist()
    trees = starts.pop()

    def tree(spot: Column | int) -> Column:
        """Number of a pivot's tree; a pivot with many vectors has several."""
        own = F.col("pivot") + 1
        return (F.element_at(F.lit(starts), own) + F.pmod(F.lit(spot), F.element_at(F.lit(parts), own))).cast("int")

    layout = "tree int, page int, leaf boolean, size int, vectors binary, above binary, radius binary, below binary, ids array<array<bigint>>"

    def build(rows: pa.Table) -> pa.Table:
        ids = rows["ids"].to_pylist()
        number, pages = rows["tree"][0].as_py(), build_tree(_matrix(rows["vector"]).reshape(len(ids), size), longest)
        kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.int32(), *[pa.binary()] * 4, pa.list_(pa.list_(pa.int64()))]
        names = [part.split()[0] for part in layout.split(", ")]
        columns = zip(*[(number, i, page.leaf, len(page.below), page.vectors.tobytes(), page.above.tobytes(), page.radius.tobytes(),
                         page.below.astype(np.int64).tobytes(), [ids[row] for row in page.below] if page.leaf else None) for i, page in enumerate(pages)])
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    index = scratch.save(placed.withColumn("tree", tree(F.xxhash64("vector"))).groupBy("tree").applyInArrow(build, layout), "pages")
    blocks = max(1, -(-n_queries // BLOCK))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")

    def search(stored: pa.Table, asking: pa.Table) -> pa.Table:
        pages, ids, found = {}, [], []
        for row in stored.to_pylist() if len(asking) else []:
            above, radius, below = (np.frombuffer(row[name], kind) for name, kind in (("above", float), ("radius", float), ("below", np.int64)))
            if row["leaf"]:
                below = len(ids) + np.arange(row["size"])
                ids += row["ids"]
            pages[row["page"]] = Page(row["leaf"], np.frombuffer(row["vectors"]).reshape(row["size"], size), above, radius, below)
        if pages:
            for query_id, vector, floor in zip(*(asking[name].to_pylist() for name in ("query_id", "vector", "floor"))):
                best = search_tree(pages, ids, longest, np.array(vector, float), query_id, k, -np.inf if floor is None else floor)
                found += [(query_id, -vec_id, score) for score, vec_id in best]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["query_id", "vec_id", "score"])

    def searched(asking: DataFrame) -> DataFrame:
        """Results of queries in their column ``tree``."""
        pages = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return pages.groupBy("tree", "block").cogroup(asking.groupBy("to_tree", "block")).applyInArrow(search, "query_id long, vec_id long, score long")

    homes = scratch.save(asked.withColumn("pivot", nearest_pivot("vector")).select("query_id", "vector", block, tree(0).alias("home")), "homes")
    near = scratch.save(searched(homes.select("query_id", "vector", "block", F.lit(None).cast("double").alias("floor"), F.col("home").alias("to_tree"))), "near")
    floors = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda number: number != F.col("home")))
    far = searched(homes.join(floors, "query_id", "left").select("query_id", "vector", "block", "floor", others.alias("to_tree")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.unionByName(far).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
