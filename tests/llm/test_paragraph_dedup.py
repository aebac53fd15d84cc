import random
from collections import Counter, defaultdict

import pytest

from pacelake.llm import queries
from pacelake.llm.paragraph_dedup import remove_repeated_passages
from pacelake.llm.passages import PassageMatcher, remove_spans
from tests.builders import read_table_rows
from tests.comparing import records, values
from tests.llm.brute_force import reference_connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, words


def word_ngrams(text, length):
    tokens = text.encode().lower().split()
    return [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]


def replace_words(original, positions, seed):
    return [
        f"edit{seed}" if pos in positions else word for pos, word in enumerate(original)
    ]


def test_query_removes_long_repeats_and_preserves_unique_documents(spark, data_dir):
    texts = values(read_table_rows(data_dir, "documents"), "doc_id", "text")
    result = {
        row["doc_id"]: row
        for row in records(queries.repeated_passages(spark, data_dir))
    }
    doc_frequencies = Counter(
        ngram for _, text in texts for ngram in set(word_ngrams(text, 15))
    )
    seen = set()
    for doc_id, text in texts:
        row, ngrams = result[doc_id], word_ngrams(text, 50)
        removed = {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        }
        remaining_words = [
            word for pos, word in enumerate(text.encode().split()) if pos not in removed
        ]
        assert row["text"].encode().split() == remaining_words
        assert row["removed_words"] == len(removed)
        assert all(
            removed.issuperset(range(i, i + 50))
            for i, ngram in enumerate(ngrams)
            if ngram in seen
        )
        if all(doc_frequencies[ngram] == 1 for ngram in word_ngrams(text, 15)):
            assert (row["text"], row["has_repeats"]) == (text, False)
        seen.update(ngrams)
    assert (
        len(result)
        == len(texts)
        > sum(row["has_repeats"] for row in result.values())
        > 0
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_clusters_of_similar_paragraphs_match_brute_force(spark, block_size):
    rng = random.Random(1)
    variants = [words(seed, 100) for seed in range(4)]
    while len(variants) < 120:
        variants.append(
            replace_words(
                rng.choice(variants),
                rng.sample(range(100), rng.choice([1, 2, 2, 3])),
                len(variants),
            )
        )
    rng.shuffle(variants)
    rows = [
        (doc_id, f"{make_text(-doc_id - 1, 5)}\n{' '.join(variant)}")
        for doc_id, variant in enumerate(variants)
    ]
    shingle_sets = {
        doc_id: set(word_ngrams(" ".join(variant), 5))
        for doc_id, variant in enumerate(variants)
    }
    canonical_ids = reference_connected_components(
        shingle_sets, lambda a, b: len(a & b) / len(a | b) >= 0.8
    )
    assert 4 < len(set(canonical_ids.values())) < 100
    # Paragraph-length anchors can't match, so this exercises only LSH banding.
    result_df = remove_repeated_passages(
        documents(spark, rows), PassageMatcher(min_words=100, run_words=100), block_size
    )
    assert values(result_df, "doc_id", "text") == [
        (doc_id, text if canonical_ids[doc_id] == doc_id else text.split("\n")[0])
        for doc_id, text in rows
    ]


def test_copied_span_removal_matches_brute_force_at_word_level(spark):
    rng = random.Random(2)
    sources = [words(seed, 160) for seed in range(12)]
    rows = []
    for doc_id in range(150):
        text = words(1000 + doc_id, rng.randint(60, 90))
        for source in rng.sample(sources, rng.randint(1, 2)):
            start = rng.randrange(100)
            text += source[
                start : start + rng.choice([30, 40, 49, 50, 51, 70])
            ] + words(rng.random(), 40)
        rows.append((doc_id, " ".join(text)))
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in rows:
        for ngram in word_ngrams(text, 50):
            doc_ids_by_ngram[ngram].add(doc_id)
    result = {
        row["doc_id"]: row
        for row in records(remove_repeated_passages(documents(spark, rows)))
    }
    source_words = {word for source in sources for word in source}
    for doc_id, text in rows:
        repeats = {
            i: min(doc_ids_by_ngram[ngram])
            for i, ngram in enumerate(word_ngrams(text, 50))
            if len(doc_ids_by_ngram[ngram]) > 1
        }
        removed = {
            pos
            for span in result[doc_id]["removed_spans"]
            for pos in range(span["start"], span["end"])
        }
        assert removed >= {
            pos
            for i, first_id in repeats.items()
            if first_id < doc_id
            for pos in range(i, i + 50)
        }
        assert source_words.issuperset(text.split()[pos] for pos in removed)
        assert all(
            span["end"] - span["start"] >= 50
            for span in result[doc_id]["removed_spans"]
        )
        assert result[doc_id]["has_repeats"] or not repeats


def test_fifty_word_threshold_applies_even_if_anchors_first_occur_elsewhere(spark):
    rows, expected = [], []
    for seed in range(20):
        for i, length in enumerate([49, 50, 50, 49]):
            doc_id = 4 * seed + i
            prefix = make_text(100 + doc_id, 70)
            suffix = make_text(200 + doc_id, 70)
            rows.append(
                (doc_id, text := f"{prefix} {make_text(seed, length)} {suffix}")
            )
            expected.append(
                (doc_id, f"{prefix} {suffix}" if i == 2 else text, length == 50)
            )
    assert (
        values(
            remove_repeated_passages(documents(spark, rows)),
            "doc_id",
            "text",
            "has_repeats",
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    passage = make_text(1, 60)
    long_text = make_text(2, 100_000)
    text_with_copy = f"{make_text(3, 80)} {passage.upper().replace(' ', chr(10), 20)} {make_text(4, 80)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, f"{passage}\nbetween\n{passage}")] * 2,
        (21, text_with_copy),
        (22, long_text),
        (23, long_text),
        (24, self_repeating_text := f"{make_text(5, 60)}\n" * 3),
        (None, f"Title\n\n{passage}\nEnd"),
        *((100 + i, passage) for i in range(200)),
    ]
    actual = values(
        remove_repeated_passages(documents(spark, rows)),
        "doc_id",
        "text",
        "has_repeats",
    )
    assert actual.pop(0) == (None, "Title\n\nEnd", True)
    assert actual == [
        *((doc_id, text, False) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, f"{passage}\nbetween", True)] * 2,
        (21, f"{make_text(3, 80)} {make_text(4, 80)}", True),
        (22, long_text, True),
        (23, "", True),
        (24, self_repeating_text, False),
        *((100 + i, "", True) for i in range(200)),
    ]


def test_passages_are_independent_of_batching():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    texts += [
        f"{make_text(count, count)}\n{make_text(-count, 3)}".encode()
        for count in (200, 26, 27, 30, 46, 47, 48, 90)
    ]
    batched = PassageMatcher().passages(texts)[0].tolist()
    unbatched = [
        [i, *row[1:]]
        for i, text in enumerate(texts)
        for row in PassageMatcher().passages([text])[0].tolist()
    ]
    assert sorted(batched) == sorted(unbatched)
    assert all(0 <= start < end <= n_words for _, n_words, start, end, *_ in batched)


def test_bands_are_tuned_to_find_pairs_at_the_threshold():
    matcher = PassageMatcher()
    bands, rows = matcher.banding
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 > 1 - (1 - 0.8**rows) ** (bands - 1)

    def has_band_collision(seed, positions):
        texts = (
            " ".join(text).encode()
            for text in (
                words(seed, 49),
                replace_words(words(seed, 49), positions, seed),
            )
        )
        original_hashes, edited_hashes = (matcher.passages([text])[1] for text in texts)
        return (original_hashes == edited_hashes).any()

    # One edit in 49 words gives a shingle Jaccard similarity of 40/50; six edits give 15/75.
    assert sum(has_band_collision(seed, [20]) for seed in range(2000)) >= 1994
    assert sum(has_band_collision(seed, range(5, 45, 7)) for seed in range(500)) < 25


@pytest.mark.parametrize(
    ("spans", "expected"),
    [
        ([(0, 1)], b" b\nc d\n"),
        ([(1, 2)], b" a\nc d\n"),
        ([(1, 3)], b" a d\n"),
        ([(0, 1), (2, 4)], b" b\n"),
    ],
)
def test_remove_spans_preserves_line_breaks(spans, expected):
    assert remove_spans(b" a b\nc d\n", spans) == expected


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
