import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData, PandasCogroupedOps

from celscope.llm import jaccard, parcels
from celscope.llm.parity import Threshold, build_bit_sketches
from celscope.llm.text import Ragged
from tests.llm.support import make_corpus_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), "edit"
        ).split()
    return " ".join(words)


def generate_mixed_texts():
    """Generate a loose cluster, a chain of edits, pairs near size band boundaries, boilerplate and very short texts."""
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    prefix_words = generate_text(rng, 150).split()
    return [
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(120)),
        *rng.sample(chain, len(chain)),
        *(
            " ".join(prefix_words[:size])
            for size in (11, 12, 20, 22, 29, 32, 60, 65, 72, 110, 119, 132, 150)
        ),
        *(f"{boilerplate} {generate_text(rng, rng.randint(1, 60))}" for _ in range(40)),
        *(generate_text(rng, rng.randint(1, 9), vocabulary=2) for _ in range(60)),
    ]


def brute_force_jaccard(texts, min_similarity, n):
    words = [text.split() for text in texts]
    shingle_sets = [
        {tuple(row[pos : pos + n]) for pos in range(max(len(row) - n + 1, 1))}
        for row in words
    ]
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    }
    return shingle_sets, {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(str(min_similarity))
    }


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(jaccard, "CONNECTING_TILE_SETS", 3)
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)


@pytest.mark.parametrize(("similarity", "n"), [(0.9, 3), (0.8, 5)])
def test_groups_match_brute_force(spark, tiny_tiles, similarity, n):
    texts = generate_mixed_texts()
    shingle_sets, edges = brute_force_jaccard(texts, similarity, n)
    component_ids = np.arange(len(texts))
    for a, b in edges:
        component_ids[np.isin(component_ids, component_ids[[a, b]])] = component_ids[
            [a, b]
        ].min()
    expected = list(zip(range(len(texts)), map(len, shingle_sets), component_ids))
    assert (
        collect_sorted_rows(
            jaccard.find_similar_groups(
                make_corpus_df(spark, enumerate(texts)), similarity, n
            )
        )
        == expected
    )


def test_pairs_match_brute_force(spark, tiny_tiles, as_if_large):
    texts = generate_mixed_texts()
    shingle_sets, edges = brute_force_jaccard(texts, 0.9, 3)
    representatives = list(map(shingle_sets.index, shingle_sets))
    result = jaccard.find_similar_pairs(make_corpus_df(spark, enumerate(texts)), 0.9, 3)
    assert Fraction(9, 10) in edges.values()
    assert collect_sorted_rows(result.members, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_rows(result.links) == [
        (*pair, float(value))
        for pair, value in edges.items()
        if set(pair) <= set(representatives)
    ]


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.9, 1.0])
def test_sketches_have_no_false_negatives_at_threshold(similarity):
    rng = np.random.default_rng(1)
    threshold = Threshold.of(similarity)
    for overlap in range(1, 600):
        difference = threshold.slack(overlap)
        shingles = rng.integers(2**64, size=overlap + difference, dtype=np.uint64)
        offset = rng.integers(difference + 1)
        pair = [shingles[: overlap + offset], shingles[offset:]]
        shingle_sets = Ragged.of_sizes(
            np.concatenate(pair), np.array(list(map(len, pair)))
        ).distinct()
        keys = threshold.blocks(shingle_sets, all_filled=False).keys.values
        assert len(set(keys)) < len(keys)
        assert (
            np.bitwise_count(np.bitwise_xor(*build_bit_sketches(shingle_sets))).sum()
            <= difference
        )


def test_near_duplicate_cluster_and_boilerplate_skip_tiled_cross_join(
    spark, monkeypatch
):
    rng = random.Random(1)
    base_text = generate_text(rng, 60)
    boilerplate = generate_text(rng, 30)
    texts = [
        f"{base_text} own{n}" if n % 2 else f"{boilerplate} {generate_text(rng, 40)}"
        for n in range(6000)
    ]
    monkeypatch.delattr(jaccard, "_crossed_tiles")
    groups_df = jaccard.find_similar_groups(make_corpus_df(spark, enumerate(texts)))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, 1 if n % 2 else n) for n in range(6000)
    ]


def test_loose_cluster_is_compared_with_little_set_replication(spark, monkeypatch):
    rng = random.Random(1)
    base_text = generate_text(rng, 200)
    texts = [
        base_text,
        *(apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(200)),
    ]
    component_ids = np.arange(len(texts))
    for a, b in brute_force_jaccard(texts, 0.8, 5)[1]:
        component_ids[np.isin(component_ids, component_ids[[a, b]])] = component_ids[
            [a, b]
        ].min()
    assigned_set_ids = []
    original_crossed_tiles = jaccard._crossed_tiles

    def spy(assignments_df):
        assigned_set_ids.extend(collect_sorted_rows(assignments_df, "set_id"))
        return original_crossed_tiles(assignments_df)

    monkeypatch.setattr(jaccard, "_crossed_tiles", spy)
    monkeypatch.setattr(parcels, "LANE_RECORDS", 1000)
    groups_df = jaccard.find_similar_groups(
        make_corpus_df(spark, enumerate(texts)), 0.8, 5
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )
    assert 0 < len(assigned_set_ids) < 1.5 * len(set(assigned_set_ids))


def test_document_with_shared_keys_in_many_buckets_is_emitted_once(spark, monkeypatch):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(60)]
    texts = [*originals, *(f"{text} end" for text in originals[:40])]
    emitted_ids = []

    def make_spy(apply_in_arrow):
        def spy(grouped, func, schema):
            result_df = apply_in_arrow(grouped, func, schema)
            if result_df.columns == ["doc_id"]:
                emitted_ids.extend(
                    doc_id for (doc_id,) in collect_sorted_rows(result_df)
                )
            return result_df

        return spy

    for grouped_cls in (GroupedData, PandasCogroupedOps):
        monkeypatch.setattr(
            grouped_cls, "applyInArrow", make_spy(grouped_cls.applyInArrow)
        )
    monkeypatch.setattr(parcels, "LANE_RECORDS", 200)
    groups_df = jaccard.find_similar_groups(
        make_corpus_df(spark, enumerate(texts)), 0.9, 3
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n % 60) for n in range(100)
    ]
    assert sorted(emitted_ids) == [n for n in range(100) if n % 60 < 40]


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 200_000)
    expected_rows = [
        (None, "a b"),
        (1, None),
        (2, None),
        (3, " "),
        (4, "a b"),
        (4, "a b"),
        (4, "other"),
    ]
    expected_rows += [(6, "É"), (7, "é"), (8, long_text)]
    duplicate_rows = [(5, " A\v\tB"), (9, f"{long_text} end"), (10, "OTHER")]
    assert_same_rows(
        jaccard.drop_near_duplicates(
            make_corpus_df(spark, expected_rows + duplicate_rows)
        ),
        make_corpus_df(spark, expected_rows),
    )
