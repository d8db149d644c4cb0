"""Exact top-k inner products with a vector-approximation file.

Every component of a vector falls into one of a few cells of equal width.  The
approximation file keeps the cells of all vectors, a few bits each.  A scan of
the cells bounds the score of every vector for every query from both sides; only
vectors whose upper bound reaches the k-th best lower bound can be results.
Their exact vectors are then read best bound first: the first few settle a
higher k-th score, and only vectors that may still beat it are read after them.

Equal vectors are kept once, with the few smallest ids that can be results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

#: Bits of a cell number.
CELL_BITS = 6
#: Vectors and queries that are compared as one block.
BLOCK, QUERY_BLOCK = 16_384, 512


def _block_of(column: str, kind: str) -> object:
    def pack(group: pa.Table) -> pa.Table:
        lists = group.column(column).combine_chunks()
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
        return pa.table({"block": group.column("block")[:1], "width": group.column("width")[:1],
                         "ids": pa.array([group.column("id").to_pylist()], pa.list_(pa.int64())),
                         "data": pa.array([flat.tobytes()], pa.binary())})
    return pack


def _bounds(keep: int, low: float, width: float) -> object:
    """For each query of a block, the vectors of the other block that may be among the best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dims, ids, query_ids = batch.column("width")[i].as_py(), *(
                    batch.column(c)[i].values.to_numpy() for c in ("ids", "query_ids"))
                cells = np.frombuffer(batch.column("data")[i].as_py(), np.uint8).reshape(len(ids), dims)
                queries = np.frombuffer(batch.column("queries")[i].as_py(), "<i8").reshape(len(query_ids), dims)
                middles = low + (cells.astype(np.float64) + 0.5) * width
                for at in range(0, len(queries), 64):
                    part = queries[at:at + 64].astype(np.float64)
                    score = part @ middles.T
                    slack = np.abs(part).sum(axis=1, keepdims=True) * (width / 2) * (1 + 1e-9) + 1e-6
                    if len(ids) > keep:
                        best = np.partition(score, len(ids) - keep, axis=1)[:, len(ids) - keep, None]
                        row, col = np.nonzero(score + slack >= best - slack)
                    else:
                        row, col = (x.ravel() for x in np.indices(score.shape))
                    near, off = score[row, col], slack[row, 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[at:at + 64][row]), pa.array(ids[col]), pa.array(near - off),
                         pa.array(near + off)], ["query", "id", "lower", "upper"])
    return run


def _score(candidates: DataFrame, classes: DataFrame) -> DataFrame:
    vectors = classes.select("id", "vector")
    of_query = classes.select(F.col("id").alias("query"), F.col("vector").alias("asked"))
    products = F.zip_with("vector", "asked", lambda x, y: x * y)
    return (candidates.join(vectors, "id").join(of_query, "query")
            .select("query", "id", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs; ``queries`` has
    the ``vec_id`` of the rows to ask for.  Equal scores rank the smaller id
    first.  Rows with a null id or vector, or a null component, take no part.
    Only vectors of the same length are compared.  Where an id repeats, its smallest vector counts.
    A query with fewer than k others gets all of them.
    """
    usable = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = stored(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    classes = stored(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
                     .select(F.col("members")[0].alias("id"), "vector", "members"), "distinct_vectors")
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id").join(
        classes.select("vector", "id"), "vector").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
    asked = stored(asked, "vector_queries")
    n, low, high = classes.select(F.count("*"), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = low or 0, high or 0
    width = max(1.0, (high - low + 1) / (1 << CELL_BITS))

    sized = classes.select("id", F.size("vector").alias("width"), "vector")
    cells = F.transform("vector", lambda x: F.least(F.floor((x - low) / width), F.lit((1 << CELL_BITS) - 1)))
    blocks = max(1, -(-n // BLOCK))
    packed_kind = "block long, width int, ids array<long>, data binary"
    approximations = stored(
        sized.select("id", "width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), cells.alias("cells"))
        .groupBy("width", "block").applyInArrow(_block_of("cells", "u1"), packed_kind), "vector_approximations")
    of_query = sized.join(asked.select(F.col("query").alias("id")).distinct(), "id")
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    questions = (
        of_query.select("id", "width", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("block"), "vector")
        .groupBy("width", "block").applyInArrow(_block_of("vector", "<i8"), packed_kind)
        .select("width", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                F.col("ids").alias("query_ids"), F.col("data").alias("queries")))
    bounded = stored(approximations.join(questions, ["width", "block"]).mapInArrow(
        _bounds(k + 1, float(low), width), "query long, id long, lower double, upper double"), "vector_bounds")

    def at_least(best: DataFrame, score: str) -> DataFrame:
        """The (k + 1)-th best score of each query, or none if it has fewer."""
        order = Window.partitionBy("query").orderBy(F.desc(score))
        return (best.withColumn("place", F.row_number().over(order)).where(F.col("place") == k + 1)
                .select("query", F.col(score).alias("floor")))

    hopeful = bounded.join(at_least(bounded, "lower"), "query", "left").where("floor is null or upper >= floor")
    by_bound = Window.partitionBy("query").orderBy(F.desc("upper"), "id")
    ordered = stored(hopeful.select("query", "id", "upper", F.row_number().over(by_bound).alias("place")),
                     "vector_candidates")
    ahead = stored(_score(ordered.where(F.col("place") <= 2 * k + 2), classes), "vector_scores")
    later = (ordered.where(F.col("place") > 2 * k + 2).join(at_least(ahead, "score"), "query", "left")
             .where("floor is null or upper >= floor"))
    scores = ahead.union(_score(later.select("query", "id"), classes))

    members = scores.join(classes.select("id", F.explode("members").alias("vec_id")), "id")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = members.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.join(top, "query").where("vec_id <> query_id").withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def quantised(embedding: str = "embedding", scale: int = 256) -> F.Column:
    """floor(scale * x) of every component; null if one is null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), quantised().alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
