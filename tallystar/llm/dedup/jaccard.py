"""Exact Jaccard similarity self-join on word shingles, as a blocked sparse matrix product.

If A is the set-by-shingle incidence matrix, A times its transpose gives all intersection sizes.
Bounds derived from the set sizes prune that product without missing any matching pair:

1. A document is pruned if too little of its probe (a subset of its shingles) occurs elsewhere.
2. Documents with identical shingle sets are collapsed into one matrix row.
3. The remaining rows are multiplied tile by tile, where ``product`` applies further bounds.

Each tile computes its intersection sizes and emits a spanning forest instead of all its pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.corpus import (
    apply_dedup_decisions,
    doc_id,
    filter_by_keys,
    id_key,
    text_key,
    select_texts,
    sanitized_text,
)
from tallystar.llm.dedup.product import BLOCK_ROWS, BlockedProduct
from tallystar.llm.dedup.shingles import PROBE_FIELDS, SET_FIELDS, Shingler
from tallystar.llm.workers import map_column
from tallystar.operators.components import find_connected_components
from tallystar.operators.grouping import union_all
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, release, replace_materialized

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def _find_candidate_ids(probes: DataFrame) -> DataFrame:
    """Return the ids with enough shared probe shingles to be near-duplicate candidates.

    Rows with the same id are aggregated together, which can only add candidates.
    """
    probes = probes.where(F.col("n_shingles") > 0).withColumn("doc_id", id_key())
    unique_shingles = (
        probes.select("doc_id", F.explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_rows"), F.min("doc_id").alias("doc_id"))
        .where(F.col("n_rows") == 1)
    )
    probe_sizes = probes.select(
        "doc_id", F.size("probe").alias("recurring"), "n_needed"
    )
    decrements = unique_shingles.select("doc_id", F.lit(-1).alias("recurring"))
    is_candidate = (F.sum("recurring") >= F.min("n_needed")).alias("enough")
    return (
        union_all([probe_sizes, decrements])
        .groupBy("doc_id")
        .agg(is_candidate)
        .where("enough")
        .select("doc_id")
    )


def _distinct_shingle_sets(docs: DataFrame, shingler: Shingler) -> DataFrame:
    return (
        map_column(select_texts(docs), "text", shingler.sets, SET_FIELDS)
        .where(F.size("shingles") > 0)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_copies"),
            F.min("doc_id").alias("least_id"),
            F.first("shingles").alias("shingles"),
        )
        .withColumns(
            {
                "set_id": F.monotonically_increasing_id(),
                "n_shingles": F.size("shingles"),
            }
        )
    )


def _assign_clusters(sets: DataFrame, edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each shingle set's ``digest`` to its ``cluster``, ``component_id`` and ``n_links``."""
    set_attributes = [
        sets.select(
            "set_id", "digest", "least_id", (F.col("n_copies") - 1).alias("n_links")
        ),
        edges.select("set_id", "n_links"),
        roots.select(F.col("node").alias("set_id"), "root"),
    ]
    members = (
        union_all(set_attributes)
        .groupBy("set_id")
        .agg(
            F.min("digest").alias("digest"),
            F.min("least_id").alias("least_id"),
            F.sum("n_links").alias("n_links"),
            F.coalesce(F.min("root"), "set_id").alias("cluster"),
        )
    )
    component_ids = members.groupBy("cluster").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup_join(members, component_ids, "cluster").select(
        "digest", "cluster", "component_id", "n_links"
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Find connected components of rows whose shingle sets meet the Jaccard ``threshold``.

    Every row gets ``n_shingles``, ``component_id`` (the smallest id in its component), ``text_key``
    and, if it has matches, a ``cluster`` number that is only valid within this result. Columns
    other than ``doc_id`` are dropped. ``count_links`` adds ``n_links``, the number of directly
    matching rows, at a cost quadratic in the number of distinct variants of a text.

    ASCII case is ignored. A text shorter than ``shingle_words`` forms a single shingle. Text that
    is null or has no words has no shingles and matches nothing. Rows with the same id are treated
    as separate documents. Rows with a null id match like any other, and ``component_id`` is null
    only if every id in the component is null. Shingles are compared by 64-bit hash, and the
    threshold is applied using integer arithmetic.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    shingler = Shingler(shingle_words, min_similarity)

    texts = docs.select(doc_id(), text_key(), sanitized_text())
    probes = materialize(map_column(texts, "text", shingler.probes, PROBE_FIELDS))
    candidate_ids = materialize(_find_candidate_ids(probes))
    doc_digests = replace_materialized(probes, probes.drop("probe", "n_needed"))

    candidate_docs = filter_by_keys(
        docs, candidate_ids, {"doc_id": id_key()}, "left_semi"
    )
    sets = replace_materialized(
        candidate_ids, _distinct_shingle_sets(candidate_docs, shingler)
    )
    edges = BlockedProduct(min_similarity, block_rows, count_links).links(sets)
    roots = find_connected_components(edges, "set_id", "linked_to")
    clusters = materialize(
        _assign_clusters(sets, edges, roots).where(F.col("n_links") > 0)
    )
    release(sets, edges, roots)
    components = lookup_join(doc_digests, clusters, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "text_key",
        "cluster",
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the smallest-id row of each of the ``jaccard_components``, preserving all columns."""
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    clustered = components.where(F.isnotnull("cluster"))
    rank = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    min_ranks = clustered.groupBy("cluster").agg(F.min(rank).alias("winner"))
    decisions = lookup_join(clustered, min_ranks, "cluster").withColumn(
        "kept", rank == F.col("winner")
    )
    return apply_dedup_decisions(docs, decisions)
