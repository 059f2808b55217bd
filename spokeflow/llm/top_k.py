"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (iDistance: Jagadish, Ooi,
Tan, Yu and Zhang, TODS 2005). A query first searches its nearest pivot's vectors to get a lower
bound on its k-th score, then searches only the pivots that the triangle inequality cannot prune.
Neither vectors nor queries are broadcast: they are cogrouped into tiles of bounded size, and skewed
pivots are split into as many cells as needed.

The sample used to fit the pivots and the data distribution affect only performance. Vectors spread
uniformly over many dimensions allow little pruning, so the search degrades to a full scan.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    col,
    desc,
    explode,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.functions.literals import array_literal
from spokeflow.llm.annuli import TopKAccumulator, Pivots, Vectors, lift_to_sphere
from spokeflow.llm.ragged import Ragged, concat_ranges
from spokeflow.workspace import materialize

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SAMPLE_ROWS_PER_PIVOT = 16

# Each side is replicated once per bucket of the other, so buckets are as large as memory allows.
_MAX_PART_VALUES = 2**21
_QUERY_BATCH_SIZE = 4096


class PivotIndex:
    """A materialised index over ``vectors`` (``vec_id``, ``embedding``); other columns are ignored.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. There is one pivot per ``cell_rows`` vectors, up to ``max_pivots``,
    fitted on a sample of 16 rows per pivot. By default the cell size grows with the square root of
    the vector count, up to 16 MB.
    """

    def __init__(
        self, vectors: DataFrame, cell_rows: int | None = None, max_pivots: int = 512
    ):
        valid_vectors = _filter_valid_vectors(vectors, "vec_id")
        squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
        agg_exprs = F.count("*"), F.max(size("embedding")), F.max(squared_norm)
        self.n_rows, self._width, max_squared_norm = valid_vectors.agg(
            *agg_exprs
        ).first()
        if not self.n_rows:
            return
        self._block_rows = cell_rows or math.ceil(
            _MAX_PART_VALUES / max(self._width, 8)
        )
        self._cell_rows = cell_rows or min(
            16 * math.isqrt(self.n_rows), self._block_rows
        )
        n_pivots = min(math.ceil(self.n_rows / self._cell_rows), max_pivots)
        sample_size = _SAMPLE_ROWS_PER_PIVOT * n_pivots
        oversampled = valid_vectors.sample(
            min(2 * sample_size / self.n_rows, 1.0), seed=0
        )
        sample = oversampled.orderBy(xxhash64("vec_id")).limit(sample_size)
        matrix = _to_padded_matrix(sample.toArrow()["embedding"], self._width)
        self._pivots = Pivots.fit(matrix, n_pivots, max_squared_norm)

        keyed = valid_vectors.withColumn(
            "key", _nearest_pivot(self._pivots, self._width, is_query=False)
        )
        row_id = monotonically_increasing_id().alias("serial")
        self._rows = materialize(
            keyed.select("vec_id", "embedding", "key.*", row_id), "pivot-index"
        )
        self._sizes = np.zeros(n_pivots, int)
        self._inner = np.full(n_pivots, np.inf)
        self._outer = np.full(n_pivots, -np.inf)
        pivot_stats = self._rows.groupBy("pivot").agg(
            F.count("*"), F.min("radius"), F.max("radius")
        )
        for pivot, *stats in pivot_stats.collect():
            self._sizes[pivot], self._inner[pivot], self._outer[pivot] = stats

    def search(
        self, queries: DataFrame, k: int, exclude_own_id: bool = False
    ) -> DataFrame:
        """Return the top ``k`` vectors per query (``query_id``, ``embedding``), or all if fewer.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with ties
        broken by the smaller id. Scores are doubles, exact for integers up to 2 ** 53. Queries are
        validated like indexed vectors and deduplicated; different queries that share an id have
        their hits merged. Duplicate ids in the index are treated as separate candidates.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if not self.n_rows:
            return _select_top_k(
                queries.sparkSession.createDataFrame(_HITS_SCHEMA.empty_table()), k
            )
        query_pivot = _nearest_pivot(self._pivots, self._width, is_query=True)["pivot"]
        keyed = (
            _filter_valid_vectors(queries, "query_id")
            .distinct()
            .withColumn("home", query_pivot)
        )
        keyed = materialize(
            keyed.withColumn("serial", monotonically_increasing_id()), "queries"
        )

        first_probes = keyed.withColumns(
            {"pivot": col("home"), "floor": lit(-math.inf)}
        )
        first_hits = materialize(
            _select_top_k(self._hits(first_probes, k, exclude_own_id), k), "first-hits"
        )
        min_scores = first_hits.where(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        bounded = keyed.join(min_scores, "query_id", "left").fillna(
            {"floor": -math.inf}
        )

        candidate_pivots = _candidate_pivots(
            self._pivots, self._width, self._inner, self._outer
        )
        routed = materialize(bounded.withColumn("pivots", candidate_pivots), "routes")
        other_probes = routed.withColumn(
            "pivot", explode(array_remove("pivots", col("home")))
        )
        return _select_top_k(
            first_hits.drop("rank").union(self._hits(other_probes, k, exclude_own_id)),
            k,
        )

    def _hits(self, probes: DataFrame, k: int, exclude_own_id: bool) -> DataFrame:
        """Search each probed pivot by pairing all of its vector cells and query blocks."""
        n_probes = np.zeros_like(self._sizes)
        for pivot, count in probes.groupBy("pivot").count().collect():
            n_probes[pivot] = count
        n_cells, n_blocks = (
            get(array_literal(map(math.ceil, n_buckets), "bigint"), "pivot")
            for n_buckets in (
                self._sizes / self._cell_rows,
                n_probes / self._block_rows,
            )
        )
        tile_keys = "pivot", "cell", "block"
        cells = _replicate_to_tiles(self._rows, "cell", n_cells, "block", n_blocks)
        blocks = _replicate_to_tiles(probes, "block", n_blocks, "cell", n_cells)
        search_tile = _make_tile_search(self._pivots, self._width, k, exclude_own_id)
        return (
            cells.select(*tile_keys, "vec_id", "embedding")
            .groupBy(*tile_keys)
            .cogroup(
                blocks.select(*tile_keys, "query_id", "embedding", "floor").groupBy(
                    *tile_keys
                )
            )
            .applyInArrow(search_tile, from_arrow_schema(_HITS_SCHEMA))
        )


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    typed = df.select(
        col(id_col).cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed.where(col(id_col).isNotNull() & is_finite)


def _replicate_to_tiles(
    df: DataFrame,
    salt_col: str,
    n_buckets: Column,
    replica_col: str,
    n_replicas: Column,
) -> DataFrame:
    """Salt each row into one bucket and replicate it for every bucket on the other side."""
    matched = df.where((n_buckets > 0) & (n_replicas > 0))
    salted = matched.withColumn(salt_col, pmod(xxhash64("serial"), n_buckets))
    return salted.withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").where(col("rank") <= k)


def _nearest_pivot(pivots: Pivots, width: int, is_query: bool) -> Column:
    @arrow_udf("pivot bigint, radius double")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(embeddings, width)
        distances = pivots.distances(
            matrix if is_query else lift_to_sphere(matrix, pivots.sphere)
        )
        key = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(key, ["pivot", "radius"])

    return find_nearest("embedding")


def _candidate_pivots(
    pivots: Pivots, width: int, min_radii: np.ndarray, max_radii: np.ndarray
) -> Column:
    @arrow_udf("array<bigint>")
    def find_candidates(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
        queries = _to_padded_matrix(embeddings, width)
        distances = pivots.distances(queries)
        min_distances = np.maximum(min_radii - distances, distances - max_radii)
        is_candidate = (
            min_distances <= pivots.reach(queries, min_scores.to_numpy())[:, None]
        )
        return Ragged.of_sizes(
            np.nonzero(is_candidate)[1].copy(), is_candidate.sum(axis=1)
        ).to_arrow()

    return find_candidates("embedding", "floor")


def _make_tile_search(
    pivots: Pivots, width: int, k: int, exclude_own_id: bool
) -> Callable:
    def to_vectors(table: pa.Table, id_col: str) -> Vectors:
        return Vectors(
            table[id_col].to_numpy(), _to_padded_matrix(table["embedding"], width)
        )

    def search_tile(cell: pa.Table, block: pa.Table) -> pa.Table:
        vectors, hits = to_vectors(cell, "vec_id"), []
        pivot = Pivots(pivots.points[cell["pivot"].to_numpy()[:1]], pivots.sphere)
        for start in range(0, len(block) if len(cell) else 0, _QUERY_BATCH_SIZE):
            batch = block.slice(start, _QUERY_BATCH_SIZE)
            top_k = TopKAccumulator(
                to_vectors(batch, "query_id"),
                batch["floor"].to_numpy(),
                k,
                exclude_own_id,
            )
            top_k.search(vectors, pivot)
            hits.append(pa.record_batch(top_k.hits(), _HITS_SCHEMA))
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    return search_tile


def _to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to ``width``.

    Truncation is safe because a query's extra dimensions would only be multiplied by zeros.
    """
    vectors = Ragged.from_arrow(embeddings)
    matrix = np.zeros((vectors.n_rows, max(width, vectors.sizes.max(initial=0))))
    matrix[vectors.owners(), concat_ranges(0, vectors.sizes)] = vectors.values
    return matrix[:, :width]
