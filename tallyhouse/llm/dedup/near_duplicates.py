"""Near-duplicate detection using SuperMinHash signatures, LSH banding, verification and union-find.

1. Identical shingle sets are deduplicated, regardless of how many documents share them.
2. Sets whose signatures match in a band are assigned to the same *bucket*.
3. Each set is compared with the pivot (most central set) of each of its buckets. This takes linear
   time and connects nearly all members of a large near-duplicate group.
4. Buckets that still contain multiple components are split into size-bounded tiles, in which all
   cross-component pairs are checked. No bucket is truncated or has to fit in a single task.

A set, bucket or component can cover much of the corpus, so joins on them salt hot keys.
"""

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm.common.arrays import get_lengths, pack_rows
from tallyhouse.llm.common.skew import join_skewed_groups
from tallyhouse.llm.common.tasks import Columns, with_batch_columns, utf8
from tallyhouse.llm.dedup.cells import build_pivot_cells, tile_cells, with_component
from tallyhouse.llm.dedup.components import connected_components
from tallyhouse.llm.dedup.shingles import shingle_sets
from tallyhouse.llm.dedup.superminhash import SLOT_DTYPE, compute_signatures
from tallyhouse.llm.dedup.verification import SimilarityConfig, find_verified_links
from tallyhouse.storage.scratch import (
    Store,
    eager_shuffle_cleanup,
    materialize,
    temporary_tables,
)

# The expected number of sets on one side of a tile.
SETS_PER_TILE = 256

# Composite key that distinguishes rows with the same id.
_ROW_KEY_COLUMNS = ["doc_id", "text_key"]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if their shingle sets meet the ``similarity`` threshold.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. ``text_key`` is a hash of the text.

    Documents with no words or a null id are never linked and always kept. Rows with the same id
    are each evaluated on their own text, so duplicate rows get the same result.
    """
    texts = docs.select(col("doc_id").cast("long"), _text_key(), utf8().alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession), temporary_tables() as store:
        sketches = store(_compute_sketches(texts, similarity), "sketches")
        sets = store(_deduplicate_shingle_sets(sketches), "sets")
        members = store(_assign_lsh_buckets(sets, similarity, store), "bucket-members")
        candidates = store(
            _join_texts(sets.join(members, "set_id", "semi"), texts), "contenders"
        )

        pivot_links = find_verified_links(
            build_pivot_cells(members, tile_sets), candidates, similarity
        )
        forest = connected_components(pivot_links, store)
        tiles = tile_cells(members, forest, tile_sets, store)
        cross_component_links = store(
            find_verified_links(tiles, candidates, similarity), "bridges"
        )
        if not cross_component_links.isEmpty():
            forest = connected_components(forest.union(cross_component_links), store)
        return materialize(
            _assign_component_ids(sketches, sets, forest, store), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group.

    Rows with identical id and text are deduplicated.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    retained_keys = groups.filter("kept").select(struct(*_ROW_KEY_COLUMNS).alias("key"))
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _text_key())
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(retained_keys.distinct(), "key", "semi")
        .select("row.*")
    )


def _text_key() -> Column:
    return xxhash64(utf8()).alias("text_key")


def _is_linkable() -> Column:
    return (col("n_shingles") > 0) & col("doc_id").isNotNull()


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_block(block: list[bytes]) -> Columns:
        sets = shingle_sets(block, similarity.shingle_words)
        signatures = compute_signatures(sets, similarity.slots)
        return {
            "n_shingles": get_lengths(sets),
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": pack_rows(
                signatures.ravel(), np.arange(len(sets) + 1) * similarity.slots
            ),
        }

    return with_batch_columns(
        texts, sketch_block, "n_shingles long, set_key binary, signature binary"
    ).drop("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the lowest-id document per shingle set, adding ``n_copies`` and a generated ``set_id``."""
    first_doc = F.min(struct(*_ROW_KEY_COLUMNS, "n_shingles", "signature")).alias(
        "first"
    )
    by_set = sketches.filter(_is_linkable()).groupBy("set_key")
    sets = by_set.agg(first_doc, count("*").alias("n_copies"))
    set_id = monotonically_increasing_id().alias("set_id")
    return sets.select("set_key", "n_copies", "first.*", set_id)


def _join_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    joined = sets.join(texts, _ROW_KEY_COLUMNS).select(
        "set_id", "n_shingles", "signature", "text"
    )
    return joined.dropDuplicates(["set_id"])


def _assign_lsh_buckets(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the members of each bucket with at least two sets, plus its ``size`` and ``pivot``.

    The pivot is the set with the largest total size across its buckets. In a cluster of edited
    copies this is the source document, which may be the only one that each copy is similar to.
    """
    band_bytes = similarity.band_slots * SLOT_DTYPE.itemsize
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = sets.select("*", band).select("set_id", "band", bucket.alias("bucket"))
    bucket_sizes = (
        banded.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    with_sizes = join_skewed_groups(
        banded, store(bucket_sizes, "buckets"), "bucket", col("size"), "set_id"
    )
    members = store(with_sizes, "members")
    centrality = F.sum("size").over(Window.partitionBy("set_id"))
    most_central = max_by("set_id", struct("company", "set_id")).alias("pivot")
    by_bucket = members.withColumn("company", centrality).groupBy("bucket", "size")
    pivots = store(by_bucket.agg(most_central), "pivots")
    return join_skewed_groups(
        members.drop("size"), pivots, "bucket", col("size"), "set_id"
    )


def _assign_component_ids(
    sketches: DataFrame, sets: DataFrame, forest: DataFrame, store: Store
) -> DataFrame:
    """Label every document with the smallest document id in its component."""
    representatives = sets.select("set_id", "set_key", "n_copies", "doc_id")
    set_components = store(with_component(representatives, forest), "placed")
    labels = set_components.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("n_sets")
    )
    labeled_sets = join_skewed_groups(
        set_components, store(labels, "names"), "component", col("n_sets"), "set_id"
    )
    labeled_sets = store(
        labeled_sets.select("set_key", "n_copies", "component_id"), "named-sets"
    )

    linkable = sketches.filter(_is_linkable())
    labeled_docs = join_skewed_groups(
        linkable, labeled_sets, "set_key", col("n_copies"), "doc_id"
    ).drop("n_copies")
    unlinkable = sketches.filter(~_is_linkable()).withColumn(
        "component_id", col("doc_id")
    )
    is_canonical = col("component_id").eqNullSafe(col("doc_id")).alias("kept")
    return labeled_docs.unionByName(unlinkable).select(
        *_ROW_KEY_COLUMNS, "n_shingles", "component_id", is_canonical
    )
