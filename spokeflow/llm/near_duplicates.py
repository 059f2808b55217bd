"""Near-duplicate detection using MinHash LSH and sequential Bayesian verification.

Candidate pairs are never materialized. Documents are hash-partitioned into blocks of bounded size.
Each task verifies the candidates in a *tile* (one block or a pair of blocks) and emits only the
edges that merge separate components.

1. Documents with identical shingle sets are linked to the smallest id, which represents them all.
2. Documents that share an LSH bucket become candidates and are grouped by a *leader* id.
3. Each leader's group is verified block by block. This takes linear time and connects nearly all
   members of even a very large near-duplicate group.
4. Candidates that share a bucket but have not been compared or connected are verified across
   blocks, so none are skipped. Only this step can be superlinear.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokeflow.llm.graph import find_connected_components
from spokeflow.llm.ragged import Ragged
from spokeflow.llm.texts import mix64, map_texts
from spokeflow.llm.verification import SimilarityConfig
from spokeflow.operators.lookup import Lookup
from spokeflow.workspace import materialize

# A document's load is its shingle count plus a base cost, which also bounds documents per block.
_BASE_LOAD, _BLOCK_LOAD = 2**10, 2**20

# Small text slices keep the MinHash working set in a CPU core's cache.
_SLICE_BYTES = 2**18

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SUMMARY_SCHEMA = (
    "n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>"
)
_VERIFICATION_DATA_SCHEMA = "load bigint, signature binary, shingles binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_load: int = _BLOCK_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Text is split on ASCII whitespace, with A-Z lowercased. Null, empty and blank texts have
    no shingles and match nothing. Rows with the same id are treated as one document, which can
    match on any of their texts. Rows with a null id have a null component and are kept. Other
    columns are ignored, and empty input produces an empty result.

    Each task holds two blocks of about ``block_load`` shingles; longer texts are not split.
    """
    summary = map_texts(
        partial(_summarize_shingle_sets, likeness),
        "text",
        _SUMMARY_SCHEMA,
        _SLICE_BYTES,
    )
    summaries = materialize(
        docs.select("doc_id", summary.alias("own")).select("doc_id", "own.*"), "bands"
    )
    unique_docs, exact_edges = _split_exact_duplicates(summaries)
    candidates = _with_verification_data(
        _find_lsh_candidates(unique_docs), docs, likeness
    )
    leader_groups = _with_n_blocks(candidates, "leader", block_load)

    initial_components = find_connected_components(
        _verify_tiles(_build_intra_group_tiles(leader_groups), likeness)
    )
    regrouped = _regroup_candidates(leader_groups, initial_components, block_load)
    cross_edges = _verify_tiles(
        _build_cross_group_tiles(candidates, regrouped), likeness
    )
    components = find_connected_components(
        initial_components.union(cross_edges).union(exact_edges)
    )

    component_id = coalesce("component", "doc_id")
    return summaries.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    If several rows share the kept id, one with the lexicographically greatest text is retained.
    """
    groups = find_near_duplicate_groups(docs, likeness).where(col("doc_id").isNotNull())
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_lookup = Lookup(
        id_counts.where(~col("kept") | (col("count") > 1)), ["doc_id"]
    )
    unique_docs = duplicate_lookup.attach(docs, "left_anti")
    repeated_ids = duplicate_lookup.table.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    max_text_row = max_by(struct("*"), coalesce("text", lit(""))).alias("row")
    deduplicated = (
        Lookup(repeated_ids, ["doc_id"])
        .attach(docs, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _summarize_shingle_sets(
    likeness: SimilarityConfig, texts: pa.StringArray
) -> pa.Array:
    """Return each shingle set's size, LSH bands and 128-bit equality digest (two 64-bit sums)."""
    sets = likeness.sets(texts)
    summands = sets.values, mix64(sets.values)
    digest = [Ragged(values.view(np.int64), sets.offsets).sums() for values in summands]
    columns = [sets.sizes, *digest, Ragged.of_matrix(likeness.bands(sets)).to_arrow()]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", *_DIGEST_COLUMNS, "bands"]
    )


def _compute_verification_data(
    likeness: SimilarityConfig, texts: pa.StringArray
) -> pa.Array:
    sets = likeness.sets(texts)
    signatures = Ragged.of_matrix(likeness.bands(sets))
    columns = [sets.sizes + _BASE_LOAD, signatures.to_binary(), sets.to_binary()]
    return pa.StructArray.from_arrays(columns, ["load", "signature", "shingles"])


def _find_shared_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the keys shared by multiple documents, with the smallest ``doc_id`` as ``leader``."""
    id_ranges = df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return materialize(
        id_ranges.where(col("leader") < col("last")).drop("last"), "shared-keys"
    )


def _split_exact_duplicates(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by shingle set, returning the representatives and the edges pointing to them."""
    valid_docs = summaries.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    with_leader = valid_docs.join(
        _find_shared_keys(valid_docs, _DIGEST_COLUMNS), _DIGEST_COLUMNS, "left"
    )
    is_representative = coalesce("leader", "doc_id") == col("doc_id")
    return with_leader.where(is_representative), with_leader.select("doc_id", "leader")


def _find_lsh_candidates(unique_docs: DataFrame) -> DataFrame:
    """Return documents with an LSH collision, along with their shared ``buckets`` and ``leader``.

    The leader is the smallest id within two hops through shared buckets. A single hop would split
    a large near-duplicate group across as many leaders as there are bands.
    """

    def propagate_leaders(members: DataFrame, leaders: DataFrame) -> DataFrame:
        by_doc = (
            members.select("doc_id", "bucket").join(leaders, "bucket").groupBy("doc_id")
        )
        assignments = by_doc.agg(
            F.min("leader").alias("leader"), collect_set("bucket").alias("buckets")
        )
        return materialize(assignments, "followers")

    doc_buckets = unique_docs.select("doc_id", explode("bands").alias("bucket"))
    first_hop = propagate_leaders(
        doc_buckets, _find_shared_keys(doc_buckets, ["bucket"])
    )
    first_hop = first_hop.withColumn("bucket", explode("buckets"))
    bucket_leaders = first_hop.groupBy("bucket").agg(F.min("leader").alias("leader"))
    return propagate_leaders(first_hop, materialize(bucket_leaders, "leaders"))


def _with_verification_data(
    candidates: DataFrame, docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add ``load``, ``signature`` and ``shingles`` to each candidate.

    Texts are re-read so that full shingle sets are only stored for candidates.
    """
    candidate_lookup = Lookup(candidates.select("doc_id"), ["doc_id"])
    texts = candidate_lookup.attach(
        docs.select("doc_id", "text"), "left_semi"
    ).distinct()
    verification_data = map_texts(
        partial(_compute_verification_data, likeness),
        "text",
        _VERIFICATION_DATA_SCHEMA,
        _SLICE_BYTES,
    )
    enriched = candidates.join(texts, "doc_id").withColumn("own", verification_data)
    return materialize(enriched.select(*candidates.columns, "own.*"), "candidates")


def _with_n_blocks(df: DataFrame, group_col: str, block_load: int) -> DataFrame:
    """Add ``n_blocks``, the number of blocks required by each row's group.

    Only the few multi-block groups are joined; the rest default to 1.
    """
    block_counts = df.groupBy(group_col).agg(
        ceil(F.sum("load") / block_load).alias("n_blocks")
    )
    large_groups = materialize(block_counts.where(col("n_blocks") > 1), "large-groups")
    return df.join(large_groups, group_col, "left").fillna({"n_blocks": 1})


def _build_intra_group_tiles(leader_groups: DataFrame) -> DataFrame:
    """Build one tile per block of each leader group.

    Multi-block groups are partitioned twice, with different salts, to connect their blocks.
    """
    salts = sequence(lit(1), least("n_blocks", lit(2)))
    block = pmod(xxhash64("doc_id", "deal"), "n_blocks")
    return leader_groups.withColumn("deal", explode(salts)).withColumns(
        {
            "tile": struct("leader", "deal", block),
            "is_right": lit(False),
            "component": col("doc_id"),
        }
    )


def _regroup_candidates(
    leader_groups: DataFrame, components: DataFrame, block_load: int
) -> DataFrame:
    """Assign each candidate a new group key, ``party``, for cross-block verification.

    A group is either a multi-block component or the remainder of a leader group. ``is_open`` flags
    the remainder of a multi-block leader group, whose members have not all been compared yet.
    """
    with_component = (
        leader_groups.select("doc_id", "leader", "buckets", "load", "n_blocks")
        .withColumnRenamed("n_blocks", "n_dealt")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    is_remainder = col("n_blocks") == 1
    group_id = when(is_remainder, col("leader")).otherwise(col("component"))
    regrouped = _with_n_blocks(with_component, "component", block_load).select(
        "doc_id",
        "component",
        "buckets",
        "load",
        struct(is_remainder.alias("is_rest"), group_id.alias("head")).alias("party"),
        (is_remainder & (col("n_dealt") > 1)).alias("is_open"),
    )
    return _with_n_blocks(materialize(regrouped, "parties"), "party", block_load)


def _build_cross_group_tiles(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks whose groups share an LSH bucket.

    Each tile includes only the documents in the shared buckets.
    """
    members = groups.withColumn("bucket", explode("buckets"))
    bucket_groups = members.select("bucket", "party", "n_blocks").distinct()
    target_groups = bucket_groups.toDF("bucket", "host", "n_host_blocks")
    doc_group_pairs_block = struct(
        "party", pmod(xxhash64("doc_id"), "n_blocks").alias("block")
    )
    doc_group_pairs = (
        members.join(target_groups, "bucket")
        .where((col("party") != col("host")) | col("is_open"))
        .select(
            "doc_id",
            "component",
            doc_group_pairs_block.alias("own"),
            "host",
            "n_host_blocks",
        )
        .distinct()
    )
    target_block = struct(col("host").alias("party"), "block")
    return (
        doc_group_pairs.join(
            candidates.select("doc_id", "signature", "shingles"), "doc_id"
        )
        .withColumn("block", explode(sequence(lit(0), col("n_host_blocks") - 1)))
        .withColumn(
            "tile", struct(least("own", target_block), greatest("own", target_block))
        )
        .withColumn("is_right", col("own") > target_block)
    )


def _verify_tiles(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Verify each tile and return edges linking merged components to their smallest id."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_right")
        sets = Ragged.from_binary(tile["shingles"], np.uint64)
        bands = Ragged.from_binary(tile["signature"], np.int64).values.reshape(
            len(tile), -1
        )
        old_ids = tile["component"].to_numpy()
        new_ids = likeness.merge(
            sets, bands, old_ids, np.count_nonzero(~tile["is_right"].to_numpy())
        )
        return pa.table(
            {"a": old_ids[new_ids != old_ids], "b": new_ids[new_ids != old_ids]}
        )

    component = col("component").cast("bigint")
    members = tiles.select("tile", "is_right", component, "signature", "shingles")
    return members.groupBy("tile").applyInArrow(verify_tile, "a bigint, b bigint")
