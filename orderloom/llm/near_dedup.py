"""Near-duplicate detection with bottom-k MinHash.

1. Hash each document's shingles with one hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets are collapsed into one representative.
2. Find candidates with an inverted index of the sketch values. Near duplicates share many values,
   so only the rarest ones are needed (prefix filtering) and boilerplate produces no candidates.
3. Group candidates by their posting lists, split each group into bounded slices, and compare each
   slice with the group's hub, its most central document. This resolves a cluster of near
   duplicates in linear time, regardless of its size.
4. Compare the remaining candidates, which share a posting list but not yet a component, in
   bounded tiles.

Every comparison estimates the similarity from the union sketch, and then verifies it on the full
shingle sets. Tasks emit spanning forests rather than all matching pairs.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.arrays import sizes_to_offsets, iter_text_blocks
from orderloom.llm.corpus import (
    document_bytes,
    deduplicate_by_key,
    store,
    exclude_keys,
    workspace,
)
from orderloom.llm.sketches import SimilarityRule, merge_linked, shingle_sets
from orderloom.networks.components import connected_components
from orderloom.operators.grouping import aggregate_by_key

_BLOCK_BYTES = 1 << 20
_SLICE_SHINGLES = 400_000
_MIN_SLICE_SIZE = 64
_TILE_COLUMNS = ("one", "other", "row", "column")
_CLASS_COLUMNS = ("doc_id", "n_shingles", "sketch")


def near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), slice_documents: int = 512
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle yields a single shingle. A null or blank text yields none and matches nothing.
    `component_id` is the smallest `doc_id` in the component, and only that document is kept. Rows
    with a null id are dropped, and duplicate ids keep the text that sorts first. `slice_documents`
    controls task size and does not affect the result.
    """
    texts = document_bytes(docs)
    with workspace(docs.sparkSession, "near-duplicates") as materialize:
        sketches = materialize(_compute_sketches(texts, rule), "sketches")
        classes = sketches.filter("n_shingles > 0").groupBy("digest")
        classes = classes.agg(*[F.min(name).alias(name) for name in _CLASS_COLUMNS])
        classes = materialize(classes, "classes")

        candidates = materialize(_find_candidates(classes, rule), "candidates")
        members = materialize(
            _link_to_hubs(candidates, texts, rule, slice_documents), "members"
        )
        comparisons = materialize(
            _intra_group_comparisons(members).union(_cross_group_comparisons(members)),
            "meetings",
        )
        links = materialize(
            _find_remaining_links(members, comparisons, rule, slice_documents), "links"
        )
        components = _connected_components(members.select("doc_id", "label"), links)

        digest_components = classes.join(components, "doc_id", "left").select(
            "digest", coalesce("component_id", "doc_id").alias("component_id")
        )
        result = sketches.join(digest_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        return store(
            result.withColumn("kept", expr("doc_id = component_id")), "components"
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the full row with the smallest `doc_id` in each `near_duplicates` component."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = near_duplicates(docs, rule).filter(~col("kept")).select("doc_id")
    return exclude_keys(docs, col("doc_id"), duplicate_ids)


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batches(batches):
        for doc_ids, block in iter_text_blocks(batches, _BLOCK_BYTES):
            doc_shingles = list(shingle_sets(block, rule.shingle_words))
            sizes = np.array([len(shingles) for shingles in doc_shingles])
            sketches = pa.ListArray.from_arrays(
                sizes_to_offsets(np.minimum(sizes, rule.sketch_size)),
                np.concatenate(
                    [shingles[: rule.sketch_size] for shingles in doc_shingles]
                ),
            )
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": sizes,
                    "digest": digests,
                    "sketch": sketches,
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_candidates(classes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return documents that share enough sketch values to match, with `rarest` and `home`.

    Two documents with `min_overlap` values in common share one that is not among the
    `min_overlap - 1` most frequent of either, so `rarest` omits those. The group key `home` is the
    smallest `doc_id` in the posting lists within a factor of two of the longest `rarest` list's
    size, so that the documents of a long posting list fall into few groups.
    """
    postings = classes.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    posting_stats = aggregate_by_key(
        postings, "value", count("*").alias("size"), F.min("doc_id").alias("first")
    )
    overlapping = (
        postings.join(posting_stats.filter("size > 1"), "value")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("size", "value", "first"))).alias("lists"),
            F.sum("size").alias("centrality"),
        )
    )
    min_overlap = least(
        lit(rule.least_overlap), ceil(col("n_shingles") * rule.percent / 100)
    )
    excess_overlap = (size("lists") - min_overlap).cast("int")
    cutoff_size = get("lists", excess_overlap)["size"]
    similar_size_lists = F.filter(
        "lists", lambda entry: entry["size"].between(cutoff_size / 2, cutoff_size * 2)
    )
    return overlapping.filter(excess_overlap >= 0).select(
        "doc_id",
        "n_shingles",
        "centrality",
        F.slice("lists.value", 1, excess_overlap + 1).alias("rarest"),
        array_min(similar_size_lists["first"]).alias("home"),
    )


def _shuffle_partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slice_count(slice_documents: int, balanced_size: float) -> Column:
    """Compute the slice count, shrinking slices if there would be too few to use every task."""
    docs_per_slice = min(slice_documents, max(_MIN_SLICE_SIZE, int(balanced_size)))
    required_slices = count("*") / docs_per_slice, F.sum("n_shingles") / _SLICE_SHINGLES
    return ceil(greatest(*required_slices)).alias("slices")


def _assign_slice(slice_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(slice_count_col))


def _all_slice_ids(slice_count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(slice_count_col) - 1)


def _link_to_hubs(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityRule, slice_documents: int
) -> DataFrame:
    """Assign each candidate the `label` of its connected component within its slice.

    A candidate is `loose` if it is not connected to the hub and its group has multiple slices.
    """
    hub = max_by("doc_id", struct("centrality", "doc_id")).alias("hub")
    balanced_size = candidates.count() / _shuffle_partition_count(candidates)
    groups = aggregate_by_key(
        candidates, "home", hub, _slice_count(slice_documents, balanced_size)
    )
    hub_slices = when(expr("doc_id = hub"), _all_slice_ids("slices"))
    sliced = (
        candidates.join(groups, "home")
        .join(texts, "doc_id")
        .withColumn(
            "slice", explode(hub_slices.otherwise(array(_assign_slice("slices"))))
        )
    )

    def label_slice(table):
        doc_ids = table["doc_id"].to_numpy()
        hub_id, num_slices, slice_id = (
            table[name][0].as_py() for name in ("hub", "slices", "slice")
        )
        labels = merge_linked(table["text"].combine_chunks(), doc_ids, rule)
        linked_to_hub = labels == labels[doc_ids == hub_id]
        table = table.select(["doc_id", "n_shingles", "text", "rarest", "home"])
        table = table.append_column("label", [np.where(linked_to_hub, hub_id, labels)])
        table = table.append_column("loose", [~linked_to_hub & (num_slices > 1)])
        return table.filter(doc_ids != hub_id) if slice_id else table

    return sliced.groupBy("home", "slice").applyInArrow(
        label_slice,
        "doc_id long, n_shingles long, text binary, rarest array<long>, home long, label long, "
        "loose boolean",
    )


def _group_key(group_col: str, loose: bool = False) -> Column:
    return struct(col(group_col).alias("home"), lit(loose).alias("loose"))


def _comparison_side(probe_key: Column, build_key: Column, is_probe: bool) -> Column:
    """Tag a document as the probe side (`one`) or build side (`other`) of a group comparison."""
    return struct(
        probe_key.alias("one"), build_key.alias("other"), lit(is_probe).alias("probes")
    )


def _intra_group_comparisons(members: DataFrame) -> DataFrame:
    """Pair each group's `loose` documents with each other and with those linked to its hub."""
    hub_key = _group_key("home")
    loose_key = _group_key("home", loose=True)
    loose_sides = (
        _comparison_side(loose_key, loose_key, True),
        _comparison_side(loose_key, loose_key, False),
        _comparison_side(hub_key, loose_key, False),
    )
    sides = when(col("loose"), array(*loose_sides))
    sides = sides.otherwise(array(_comparison_side(hub_key, loose_key, True)))
    unresolved = members.join(
        aggregate_by_key(members.filter("loose"), "home"), "home", "left_semi"
    )
    return unresolved.select("doc_id", "n_shingles", inline(sides))


def _cross_group_comparisons(members: DataFrame) -> DataFrame:
    """Pair groups that share a `rarest` value.

    Only documents with a shared value are included, so a large group is not compared in full with
    every small group that barely overlaps it.
    """
    postings = members.select(
        "doc_id", "n_shingles", "home", explode("rarest").alias("value")
    )
    value_groups = postings.select("value", "home").distinct()
    neighbours = value_groups.join(
        value_groups.toDF("value", "abroad"), "value"
    ).filter("home != abroad")
    neighbours = aggregate_by_key(
        neighbours, ["value", "home"], collect_list("abroad").alias("abroad")
    )
    own_key = _group_key("home")
    neighbour_key = _group_key("abroad")
    side = when(expr("home < abroad"), _comparison_side(own_key, neighbour_key, True))
    return (
        postings.join(neighbours, ["value", "home"])
        .groupBy("doc_id", "n_shingles", "home")
        .agg(array_distinct(flatten(collect_list("abroad"))).alias("abroad"))
        .withColumn("abroad", explode("abroad"))
        .select(
            "doc_id",
            "n_shingles",
            side.otherwise(_comparison_side(neighbour_key, own_key, False)).alias(
                "role"
            ),
        )
        .select("doc_id", "n_shingles", "role.*")
    )


def _find_remaining_links(
    members: DataFrame,
    comparisons: DataFrame,
    rule: SimilarityRule,
    slice_documents: int,
) -> DataFrame:
    """Find links between labels, using tiles that pair one slice from each side of a comparison."""
    num_partitions = _shuffle_partition_count(members)
    sides = comparisons.groupBy("one", "other", "probes")
    pair_counts = (
        sides.count().groupBy("one", "other").agg(product("count").alias("pairs"))
    )
    balanced_size = math.sqrt(
        (pair_counts.select(F.sum("pairs")).first()[0] or 0) / (2 * num_partitions)
    )
    slice_counts = aggregate_by_key(
        sides.agg(_slice_count(slice_documents, balanced_size)),
        ["one", "other"],
        max_by("slices", "probes").alias("one_slices"),
        min_by("slices", "probes").alias("other_slices"),
    )
    comparison_docs = comparisons.join(slice_counts, ["one", "other"])
    comparison_docs = comparison_docs.join(
        members.select("doc_id", "label", "text"), "doc_id"
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    tiles = when(
        col("probes"),
        transform(
            _all_slice_ids("other_slices"),
            lambda i: make_tile(_assign_slice("one_slices"), i),
        ),
    ).otherwise(
        transform(
            _all_slice_ids("one_slices"),
            lambda i: make_tile(i, _assign_slice("other_slices")),
        )
    )
    tiled = comparison_docs.select("*", inline(tiles)).filter(
        "one != other OR row <= column"
    )

    def find_tile_links(table):
        table = table.sort_by([("probes", "descending")])
        old_labels = table["label"].to_numpy()
        num_probes = int(table["probes"].to_numpy().sum())
        new_labels = merge_linked(
            table["text"].combine_chunks(), old_labels, rule, num_probes
        )
        links = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"label": links[0], "linked": links[1]})

    # Distribute each comparison's tiles round-robin to avoid skew from several full tiles in a task.
    partition_id = pmod(
        expr("hash(one, other) + row * other_slices + column"), lit(num_partitions)
    )
    return (
        tiled.select(
            partition_id.cast("int").alias("task"),
            *_TILE_COLUMNS,
            "probes",
            "label",
            "text",
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", *_TILE_COLUMNS)
        .applyInArrow(find_tile_links, "label long, linked long")
    )


def _connected_components(doc_labels: DataFrame, links: DataFrame) -> DataFrame:
    """Map each labelled document to the smallest `doc_id` in its connected component."""
    roots = connected_components(links).withColumnRenamed("node", "label")
    doc_roots = doc_labels.join(roots, "label", "left").select(
        "doc_id", coalesce("root", "label").alias("root")
    )
    component_ids = aggregate_by_key(
        doc_roots, "root", F.min("doc_id").alias("component_id")
    )
    return doc_roots.join(component_ids, "root").drop("root")
