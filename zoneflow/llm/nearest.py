"""Exact search for the vectors with the highest inner products, as a join of Voronoi cells.

Vectors are grouped by their nearest pivot.  A vector x at distance d from its pivot p scores between
q.p - |q|d and q.p + |q|d for a query q.  Short summaries of the cells therefore tell which score a query is
sure to reach, and which cells can't offer as much; it is sent to the others only, and solved there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Vectors that the pivots are chosen from, vectors a pivot should stand for, and most pivots.
PIVOT_SAMPLE, CELL_ROWS, MOST_PIVOTS = 4096, 4096, 256
#: Vectors and queries that meet in one group; larger cells are split.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096
EXACT = 2.0**53


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point where all sums are small enough to be exact there."""
    most = [float(np.abs(one.astype(float)).max(initial=0)) for one in (queries, rows)]
    if most[0] * most[1] * max(queries.shape[1], 1) < EXACT:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def choose_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """At most `count` different rows, each the one farthest from those before it."""
    pivots, distances = [], np.full(len(rows), np.inf)
    while len(rows) and len(pivots) < count and distances.max() > 0:
        pivots.append(rows[distances.argmax()])
        distances = np.minimum(distances, np.linalg.norm(rows - pivots[-1], axis=1))
    return np.array(pivots, float).reshape(len(pivots), rows.shape[1])


def best_scores(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the `count` highest scores, from high to low; earlier ones first on a tie."""
    if len(scores) > count:
        enough = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        enough = np.arange(len(scores))
    return enough[np.argsort(-scores[enough], kind="stable")][:count]


def top_inner_products(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the `count` best other vectors of every query.

    `vectors` has vec_id and vector (an array of whole numbers); `is_query` picks the queries from it.  Ranks
    begin at 1, and the smaller vec_id wins a tie; with fewer other vectors there are fewer rows.  Rows with a
    null vec_id or vector take no part, and shorter vectors count as if they ended in zeros.  A repeated vec_id
    is a candidate for others as often as it occurs, and as a query counts once.
    """
    points = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    size, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int((1 << 30) * min(1, PIVOT_SAMPLE / max(size, 1))))
    pivots = choose_pivots(matrix(sample.orderBy("vec_id", "vector").toPandas()["vector"], width or 0), min(MOST_PIVOTS, 1 + size // CELL_ROWS))
    if not len(pivots):
        pivots = np.zeros((1, width or 0))

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = matrix(batch["vector"], pivots.shape[1]).astype(float)
            distances = np.array([np.linalg.norm(rows - pivot, axis=1) for pivot in pivots])
            yield batch.assign(cell=distances.argmin(0), distance=distances.min(0))

    schema = StructType([*points.schema.fields]).add("cell", "long").add("distance", "double")
    placed = points.mapInPandas(located, schema).checkpoint()
    by_distance = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    # copies count once, and one more is kept than asked for, as a query leaves out its own
    nearby = placed.groupBy("cell", "vec_id").agg(F.min("distance").alias("distance"))
    closest = nearby.withColumn("place", by_distance).where(F.col("place") <= count + 1).toPandas()
    places = closest[["vec_id"]].assign(place=np.arange(len(closest)))
    cells = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).orderBy("cell").toPandas()
    cells["blocks"] = 1 + cells["rows"] // BLOCK_ROWS

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = matrix(batch["vector"], pivots.shape[1]).astype(float)
            lengths, centres = np.linalg.norm(rows, axis=1)[:, None], rows @ pivots.T
            sure = centres[:, closest["cell"]] - lengths * closest["distance"].to_numpy()
            own = batch[["vec_id"]].assign(row=np.arange(len(batch))).merge(places, on="vec_id")
            sure[own["row"], own["place"]] = -np.inf
            floor = np.partition(sure, -count)[:, -count] if sure.shape[1] >= count else np.full(len(rows), -np.inf)
            floor = floor - 1e-6 * (1 + np.abs(floor))  # distances are rounded
            possible = centres[:, cells["cell"]] + lengths * cells["radius"].to_numpy() * (1 + 1e-9)
            for at, cell in enumerate(cells.itertuples()):
                sent = batch[possible[:, at] >= floor]
                for block in range(cell.blocks):
                    yield sent.assign(cell=cell.cell, block=block)

    found = placed.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_blocks = 1 + found.count() // BLOCK_QUERIES
    queries = found.mapInPandas(routed, StructType([*points.schema.fields]).add("cell", "long").add("block", "long"))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    split = F.create_map(*(F.lit(int(x)) for row in cells.itertuples() for x in (row.cell, row.blocks))) if len(cells) else F.create_map()
    block = F.pmod(F.xxhash64("vec_id"), split[F.col("cell").cast("int")]) if len(cells) else F.lit(0)
    rows = placed.select("vec_id", "vector", "cell", block.cast("long").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))

    def solved(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        offered = offered.sort_values("vec_id")
        ids, own = offered["vec_id"].to_numpy(), matrix(offered["vector"], pivots.shape[1])
        results = [pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0, np.int64)})]
        for start in range(0, len(asked) if len(ids) else 0, 256):
            some = asked.iloc[start : start + 256]
            for query, scores in zip(some["vec_id"], inner_products(matrix(some["vector"], pivots.shape[1]), own), strict=True):
                others = np.flatnonzero(ids != query)
                best = others[best_scores(scores[others], count)]
                results.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(results)

    keys = ["cell", "block", "part"]
    pairs = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(solved, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and vector: every component times `scale`, rounded down.

    Embeddings that are null or hold a null, an infinite or an undefined component have a null vector.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.select("vec_id", F.when(~bad, vector).alias("vector"))
