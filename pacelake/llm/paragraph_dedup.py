"""Passage-level deduplication across documents, using MinHash LSH on paragraphs.

1. Extract the passages of each text (see `passages`) and deduplicate identical paragraphs.
2. Fetch the text of paragraphs that share an LSH bucket and verify them by exact Jaccard similarity.
3. Cluster verified pairs into connected components. Identical passages always belong to the same cluster.
4. For each cluster that spans multiple documents, keep the first occurrence and remove the others.
5. Compare all word n-grams (runs) around the anchors at removal boundaries, so that copied text is removed in full.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pacelake.llm.documents import sanitized_text
from pacelake.llm.links import LINK_SCHEMA
from pacelake.llm.passages import (
    PassageMatcher,
    RepeatedPassage,
    merge_spans,
    remove_spans,
)
from pacelake.llm.steps import saved, saved_as_table
from pacelake.llm.tasks import chunk_by_weight, map_batches, map_groups, map_rows
from pacelake.operators.components import connected_components
from pacelake.operators.groups import join_salted

BLOCK_SIZE = 256
RESULT_SCHEMA = (
    "doc_id long, text string, has_repeats boolean, removed_words long, "
    "removed_spans array<struct<start: int, end: int>>"
)

# The two halves of the 128-bit content hash that identifies a passage. The first is also a paragraph's graph node id.
_CONTENT_KEYS = ["node", "check"]
_PASSAGE_SCHEMA = (
    "doc_id long, variant long, n_words int, start int, end int, node long, check long, "
    "is_paragraph boolean, bands array<long>"
)
_PLAN_SCHEMA = (
    "document struct<doc_id: long, variant: long>, spans array<array<int>>, has_repeats boolean, "
    "loose array<struct<node: long, least: int, most: int>>"
)
_RUN_SCHEMA = (
    "doc_id long, variant long, start int, node long, check long, is_again boolean"
)
# Hash texts in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


def remove_repeated_passages(
    docs: DataFrame,
    matching: PassageMatcher = PassageMatcher(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove later occurrences of shared passages, returning each row's `doc_id`, `text` and removal details.

    `has_repeats` is also set for documents that keep the first occurrence, chosen by smallest id and then earliest
    position. `removed_spans` are zero-based, end-exclusive word offsets. A copied sequence of at least `run_words` words
    is removed in full, while an isolated shorter one is kept unless it is a paragraph. Passages repeated only within
    one document are kept. Matching is ASCII case-insensitive. `block_size` limits the work per task and does not affect
    the result.

    Null, empty and short texts are returned unchanged, and long texts are never truncated. Null ids sort last. Rows
    that share an id, such as duplicate rows, each retain the passages kept for that id. Other columns are ignored.
    Empty input gives empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("variant"),
        when(isnotnull("text"), sanitized_text()).cast("binary").alias("text"),
    )
    with saved_as_table(
        map_batches(texts, partial(_extract_passages, matching), _PASSAGE_SCHEMA)
    ) as passages:
        buckets = _find_candidate_buckets(passages, block_size)
        components = _find_components(
            buckets,
            _fetch_paragraph_words(buckets, passages, texts),
            matching,
            block_size,
        )
        clusters = _find_shared_clusters(passages, components)
        repeats = saved(_collect_repeats(passages, clusters))
    initial_plans = saved(
        map_batches(repeats, partial(_plan_removals, matching), _PLAN_SCHEMA)
    )
    with saved_as_table(
        _find_boundary_runs(initial_plans, clusters, repeats, texts, matching)
    ) as runs:
        plans = (
            initial_plans.filter("has_repeats")
            .select("document", "spans")
            .unionByName(_find_shared_runs(runs, matching))
        )
        removals = saved(
            plans.groupBy("document").agg(flatten(collect_list("spans")).alias("spans"))
        )
    annotated = (
        texts.select("*", _document_key())
        .join(removals, "document", "left")
        .select("doc_id", "text", "spans")
    )
    return map_rows(
        annotated, lambda rows: (_apply_removals(*row) for row in rows), RESULT_SCHEMA
    )


def _document_key() -> Column:
    """Return the join key from a passage to its document. Wrapping it in a struct makes the join null-safe."""
    return struct("doc_id", "variant").alias("document")


def _take_document_keys(batch: pa.RecordBatch, doc_indices: np.ndarray) -> dict:
    return {name: batch[name].take(doc_indices) for name in ("doc_id", "variant")}


def _extract_passages(
    matching: PassageMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        offset = 0
        for texts in chunk_by_weight(
            (text or b"" for text in batch["text"].to_pylist()), len, _CHUNK_BYTES
        ):
            rows, band_keys = matching.passages(texts)
            is_paragraph = np.arange(len(rows)) < len(band_keys)
            bands = pa.ListArray.from_arrays(
                np.append(0, is_paragraph.cumsum() * band_keys.shape[1]),
                band_keys.ravel(),
            )
            columns = dict(
                zip(
                    ["n_words", "start", "end", *_CONTENT_KEYS], rows.T[1:], strict=True
                )
            )
            yield _take_document_keys(batch, offset + rows[:, 0]) | columns | {
                "is_paragraph": is_paragraph,
                "bands": bands,
            }
            offset += len(texts)


def _find_candidate_buckets(passages: DataFrame, block_size: int) -> DataFrame:
    """Return `(band, node, block, blocks)` for LSH buckets with multiple distinct paragraphs, hashed into blocks."""
    paragraphs = passages.filter("is_paragraph").select("node", "bands").distinct()
    with saved_as_table(paragraphs) as distinct_paragraphs:
        entries = distinct_paragraphs.select(explode("bands").alias("band"), "node")
        shared_bands = saved(entries.groupBy("band").count().filter("count > 1"))
        n_blocks = ceil(col("count") / block_size)
        # Each band partitions differently, so within-block comparisons already connect large near-duplicate clusters.
        block = pmod(xxhash64("band", "node"), n_blocks)
        members = join_salted(entries, shared_bands, ["band"], "count", "node")
        return saved(
            members.select(
                "band", "node", block.alias("block"), n_blocks.alias("blocks")
            )
        )


def _fetch_paragraph_words(
    buckets: DataFrame, passages: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return `(node, words)` for each candidate paragraph, read from one of the documents that contain it."""
    occurrences = passages.filter("is_paragraph").join(buckets, "node", "semi")
    locations = occurrences.groupBy("node").agg(
        F.min(struct(_document_key(), "start", "end")).alias("at")
    )
    doc_spans = locations.groupBy("at.document").agg(
        collect_list(array("node", "at.start", "at.end")).alias("spans")
    )

    def extract_paragraphs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, spans in rows:
            words = text.split()
            yield from (
                (node, b" ".join(words[start:end])) for node, start, end in spans
            )

    source_docs = (
        texts.select(_document_key(), "text")
        .join(doc_spans, "document")
        .select("text", "spans")
    )
    return saved(
        map_rows(source_docs, extract_paragraphs, "node long, words binary").distinct()
    )


def _find_components(
    buckets: DataFrame, paragraphs: DataFrame, matching: PassageMatcher, block_size: int
) -> DataFrame:
    """Return `(node, component)` for matched paragraphs, equivalent to verifying all pairs in each bucket."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        members = tiles.join(paragraphs, "node").select(
            "band", "block", "turn", "component", "words"
        )
        return map_groups(
            members,
            ["band", "block", "turn"],
            ["component"],
            partial(_verify_candidates, matching),
            LINK_SCHEMA,
        )

    initial_components = connected_components(
        find_edges(buckets.withColumns({"turn": lit(0), "component": col("node")}))
    )
    tiles = saved(_build_cross_block_tiles(buckets, initial_components, block_size))
    if tiles.isEmpty():
        return initial_components
    return connected_components(
        initial_components.toDF("node", "neighbour").unionByName(find_edges(tiles))
    )


def _build_cross_block_tiles(
    buckets: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """In multi-block buckets, replicate paragraphs outside the largest component to every block, batched by `turn`."""
    large_buckets = buckets.filter("blocks > 1").join(components, "node", "left")
    large_buckets = saved(
        large_buckets.withColumn("component", coalesce("component", "node"))
    )
    bucket_stats = (
        large_buckets.groupBy("band", "component")
        .count()
        .groupBy("band")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("size"),
            ceil((F.sum("count") - F.max("count")) / block_size).alias("turns"),
        )
    )
    members = join_salted(
        large_buckets, saved(bucket_stats.filter("turns > 0")), ["band"], "size", "node"
    )
    block_rows = members.withColumn("turn", explode(sequence(lit(0), col("turns") - 1)))
    probe_rows = (
        members.filter(col("component") != col("largest"))
        .withColumn("turn", pmod(xxhash64("node"), "turns"))
        .withColumn(
            "block",
            explode(array_remove(sequence(lit(0), col("blocks") - 1), col("block"))),
        )
    )
    return block_rows.unionByName(probe_rows).select(
        "band", "block", "turn", "node", "component"
    )


def _verify_candidates(
    matching: PassageMatcher, _: tuple, members: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield edges between matching components in a tile. Each cluster comparison stops at the first similar pair."""
    clusters = {}
    for component, rows in groupby(members, itemgetter(0)):
        shingle_sets = [matching.shingle_set(words) for _, words in rows]
        matched = [
            other
            for other, other_shingle_sets in clusters.items()
            if any(
                matching.are_similar(*pair)
                for pair in product(shingle_sets, other_shingle_sets)
            )
        ]
        yield from ((component, other) for other in matched)
        clusters[component] = [
            member for other in matched for member in clusters.pop(other)
        ] + shingle_sets


def _aggregate_by_content(passages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group passages by content hash, returning the occurrence count and the minimum and maximum document id."""
    return passages.groupBy(*_CONTENT_KEYS).agg(
        F.min("doc_id").alias("first_id"),
        F.max(coalesce("doc_id", lit(2**63 - 1))).alias("last_id"),
        F.count("*").alias("size"),
        *extra_aggs,
    )


def _is_shared() -> Column:
    return col("first_id") < col("last_id")


def _find_shared_clusters(passages: DataFrame, components: DataFrame) -> DataFrame:
    """Return the content hashes whose `component` spans multiple document ids, each with the smallest of those ids."""
    is_linked = isnotnull("component")
    content_stats = _aggregate_by_content(
        passages, bool_or("is_paragraph").alias("can_link")
    )
    # Most passages are anchors that occur only once, so filter them out before the join.
    labelled = (
        content_stats.filter(_is_shared() | col("can_link"))
        .drop("can_link")
        .join(components, "node", "left")
    )
    repeated = saved(labelled.filter(_is_shared() | is_linked))

    linked = repeated.filter(is_linked)
    component_stats = linked.groupBy("component").agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.count("*").alias("members"),
    )
    clustered = join_salted(
        linked.drop("first_id", "last_id"),
        component_stats,
        ["component"],
        "members",
        "node",
    )
    singletons = repeated.filter(~is_linked).withColumn("component", col("node"))
    return saved(clustered.filter(_is_shared()).drop("members").unionByName(singletons))


def _find_occurrences(passages: DataFrame, content_stats: DataFrame) -> DataFrame:
    """Join passages to `content_stats` on content hash, setting `is_first` for occurrences in the first document."""
    occurrences = join_salted(
        passages,
        content_stats,
        _CONTENT_KEYS,
        "size",
        struct("doc_id", "variant", "start"),
    )
    return occurrences.withColumn("is_first", col("doc_id").eqNullSafe(col("first_id")))


def _collect_repeats(passages: DataFrame, clusters: DataFrame) -> DataFrame:
    """Collect the passages that belong to `clusters` into one row per `document`."""
    repeats = collect_set(struct(*RepeatedPassage._fields)).alias("repeats")
    return (
        _find_occurrences(passages, clusters)
        .groupBy("doc_id", "variant", "n_words")
        .agg(repeats)
        .select(_document_key(), "n_words", "repeats")
    )


def _plan_removals(
    matching: PassageMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the confirmed removal `spans` and unresolved (`loose`) anchors per `document` from `_collect_repeats`."""

    def plan_document(repeats: Iterator[RepeatedPassage], n_words: int) -> tuple:
        kept, duplicates = {}, []
        for repeat in sorted(repeats):
            if (
                not repeat.is_first
                or kept.setdefault(repeat.component, repeat) is not repeat
            ):
                duplicates.append(repeat)
        spans, unresolved = matching.settle(duplicates, n_words)
        kept_spans, kept_unresolved = matching.settle(list(kept.values()), n_words)
        has_repeats = bool(spans or kept_spans)
        return (
            spans,
            has_repeats,
            list(unresolved if has_repeats else unresolved | kept_unresolved),
        )

    for batch in batches:
        fields = (
            field.to_numpy(zero_copy_only=False).tolist()
            for field in batch["repeats"].flatten().flatten()
        )
        repeats = map(RepeatedPassage, *fields)
        doc_repeats = (
            islice(repeats, count)
            for count in batch["repeats"].value_lengths().to_pylist()
        )
        spans, has_repeats, unresolved = zip(
            *map(plan_document, doc_repeats, batch["n_words"].to_pylist()), strict=True
        )
        yield {
            "document": batch["document"],
            "spans": spans,
            "has_repeats": has_repeats,
            "loose": unresolved,
        }


def _find_boundary_runs(
    plans: DataFrame,
    clusters: DataFrame,
    repeats: DataFrame,
    texts: DataFrame,
    matching: PassageMatcher,
) -> DataFrame:
    """Return the runs that extend past a planned removal, and their counterparts in all documents with that anchor."""
    offset_bounds = F.min("least").alias("least"), F.max("most").alias("most")
    sizes = clusters.select("node", "size")
    unresolved = saved(
        plans.select(inline("loose"))
        .groupBy("node")
        .agg(*offset_bounds)
        .join(sizes, "node")
    )
    occurrences = repeats.select("document.*", inline("repeats"))
    anchors = join_salted(
        occurrences, unresolved, ["node"], "size", struct("doc_id", "variant", "start")
    )
    start_range = array(col("start") - col("most"), col("start") - col("least") + 1)
    doc_ranges = anchors.groupBy("doc_id", "variant").agg(
        collect_list(start_range).alias("starts")
    )

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            doc_runs = list(
                map(
                    matching.runs,
                    batch["text"].to_pylist(),
                    batch["starts"].to_pylist(),
                )
            )
            if any(doc_runs):
                start, digests, is_repeat = zip(
                    *chain.from_iterable(doc_runs), strict=True
                )
                node, check = (
                    np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                )
                doc_indices = np.arange(len(doc_runs)).repeat(
                    [len(runs) for runs in doc_runs]
                )
                yield _take_document_keys(batch, doc_indices) | {
                    "start": start,
                    "node": node,
                    "check": check,
                    "is_again": is_repeat,
                }

    source_docs = texts.select("*", _document_key()).join(
        doc_ranges.select(_document_key(), "starts"), "document"
    )
    return map_batches(source_docs.drop("document"), extract_runs, _RUN_SCHEMA)


def _find_shared_runs(runs: DataFrame, matching: PassageMatcher) -> DataFrame:
    """Return `(document, spans)` for runs shared by multiple document ids. `spans` is null where the runs are kept."""
    occurrences = _find_occurrences(
        runs, saved(_aggregate_by_content(runs).filter(_is_shared()))
    )
    start = when(col("is_again") | ~col("is_first"), col("start"))
    # Runs that start fewer than `run_words` apart overlap, so one span from the first to the last covers them all.
    overlapping = occurrences.groupBy(
        "doc_id", "variant", floor(col("start") / matching.run_words)
    )
    span = array(F.min(start), F.max(start) + matching.run_words)
    return overlapping.agg(when(F.count(start) > 0, array(span)).alias("spans")).select(
        _document_key(), "spans"
    )


def _apply_removals(
    doc_id: int | None, text: bytes | None, removals: list[list[int]] | None
) -> tuple:
    spans = merge_spans(removals or ())
    removed_words = sum(end - start for start, end in spans)
    return (
        doc_id,
        remove_spans(text, spans) if spans else text,
        removals is not None,
        removed_words,
        spans,
    )
