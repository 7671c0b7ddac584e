"""Test near-duplicate detection for texts and vectors against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from nextpick.llm import near_duplicates, tiles, vector_duplicates
from nextpick.llm.components import connected_components
from nextpick.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from nextpick.llm.pivots import count_shared_pivots
from nextpick.llm.shingles import ShingleSets, similarity_sketches
from nextpick.llm.vector_duplicates import group_similar_vectors
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    generate_words,
    with_clashing_columns,
    words_of,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def get_component_min_ids(ids, edges):
    """Return the smallest non-null ID in each node's connected component."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def reference_text_dedup(rows):
    shingle_sets = []
    for row in rows:
        words = [word.encode().lower() for word in words_of(row[1])]
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    ids = [row[0] for row in rows]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(
            ids, shingle_sets, get_component_min_ids(ids, edges)
        )
    ]


def make_near_duplicate_clusters(seed):
    """Generate loose and tight clusters, a chain of overlapping texts, and pairs around the similarity threshold."""
    rng, texts = random.Random(seed), []
    for num_variants, max_edits in ((90, 3), (40, 1), (30, 5)):
        texts.append(original := generate_words(rng, 110))
        for _ in range(num_variants):
            edit_positions = set(rng.sample(range(110), rng.randint(0, max_edits)))
            texts.append(
                [
                    f"{word}{len(texts)}" if i in edit_positions else word
                    for i, word in enumerate(original)
                ]
            )
    chain_words = generate_words(rng, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    for num_shared in (74, 75, 76) * 8:
        words = generate_words(rng, 104)
        texts += [words, words[: num_shared + 4]]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def test_text_groups_match_brute_force(spark):
    rows = make_near_duplicate_clusters(1)
    assert to_multiset(
        group_near_duplicates(make_documents(spark, rows))
    ) == to_multiset(reference_text_dedup(rows))


def test_splitting_buckets_into_blocks_preserves_groups(spark_without_broadcasts):
    rows = make_near_duplicate_clusters(2)
    result = group_near_duplicates(
        make_documents(spark_without_broadcasts, rows), block_rows=16
    )
    assert to_multiset(result) == to_multiset(reference_text_dedup(rows))


def test_large_cluster_verification_is_spread_across_partitions(spark, monkeypatch):
    words = generate_words(random.Random(4), 200)
    build_blocks = near_duplicates._family_blocks
    partition_sizes = []
    rows = [(doc_id, " ".join([*words, f"end{doc_id}"])) for doc_id in range(3000)]

    def record_partition_sizes(*args):
        blocks = build_blocks(*args)
        partition_sizes.extend(
            row["count"]
            for row in blocks.groupBy(spark_partition_id()).count().collect()
        )
        return blocks

    monkeypatch.setattr(near_duplicates, "_family_blocks", record_partition_sizes)
    result = group_near_duplicates(make_documents(spark, rows), block_rows=32)
    assert to_multiset(result) == to_multiset(
        [(doc_id, 197, 0, doc_id == 0) for doc_id in range(3000)]
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_groups_edge_case_texts(spark):
    docs = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    assert to_multiset(group_near_duplicates(docs)) == to_multiset(
        reference_text_dedup(make_edge_case_rows())
    )


def test_dedup_keeps_one_row_per_group_and_all_columns(spark):
    docs = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in (1, 2, 3, 4, -6, None, None, 8, 9, 9, 10, 11)]
    )


def test_empty_corpus_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_estimate_jaccard_similarity_across_set_sizes(size):
    rng = random.Random(size)
    bins = SimilarityConfig().bins
    word_lists = [generate_words(rng, size + 4) for _ in range(60)]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words, words[: size * 3 // 4 + 4])
    ]
    sketches = similarity_sketches(ShingleSets.of(pa.array(texts), 5), bins)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.015)
    assert estimates.std() < 1.2 * np.sqrt(0.75 * 0.25 / bins)


def test_single_shingle_fills_every_bin():
    left, right = similarity_sketches(
        ShingleSets.of(pa.array(["one", "other"]), 5), 200
    )
    assert (left != right).all()


def test_connected_components_on_path_and_star_graphs(spark_without_broadcasts):
    path = random.Random(3).sample(range(100, 400), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    expected = [
        *((node, 100) for node in range(101, 400)),
        *((node, 500) for node in (*range(501, 700), 999)),
        (9, 8),
    ]
    assert to_multiset(
        connected_components(
            make_df(spark_without_broadcasts, edges, "node long, other long")
        )
    ) == to_multiset(expected)


def reference_vector_dedup(rows):
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    min_ids = get_component_min_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (vec_id, int(degree), min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(1) - 1, min_ids)
    ]


@pytest.mark.parametrize(("block_rows", "tile_rows"), [(512, 512), (32, 10)])
def test_vector_neighbor_counts_and_groups_match_brute_force(
    spark, monkeypatch, block_rows, tile_rows
):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((200, 48))
    neighbors = centroids[[0] * 120 + [1, 2, 3] * 5] + 0.1 * rng.standard_normal(
        (135, 48)
    )
    vectors = np.vstack(
        [centroids, neighbors, centroids[[0, 0, 1, 9, 9]], 3 * centroids[[10]]]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    result = group_similar_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), block_rows=block_rows
    )
    assert to_multiset(result) == to_multiset(reference_vector_dedup(rows))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, vectors = np.random.default_rng(2), []
    for cosine in (0.9001, 0.8999) * 1000:
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + np.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    rows = list(enumerate(vectors))
    matched_ids = {
        row.vec_id
        for row in group_similar_vectors(
            make_df(spark, rows, EMBEDDINGS_SCHEMA)
        ).collect()
        if row.n_links
    }
    expected_ids = {
        vec_id for vec_id, degree, *_ in reference_vector_dedup(rows) if degree
    }
    assert matched_ids <= expected_ids and len(expected_ids) == 2000
    assert len(matched_ids) >= 0.98 * len(expected_ids)


@pytest.mark.parametrize(("mean_cosine", "topics"), [(0.5, 1), (0.7, 1), (0.7, 3)])
def test_candidate_pruning_keeps_high_recall_on_anisotropic_vectors(
    spark, monkeypatch, mean_cosine, topics
):
    rng = np.random.default_rng(3)
    vectors = []
    residual_cosine = (0.9001 - mean_cosine) / (1 - mean_cosine)
    for pair in range(2000):
        base, orthogonal = np.linalg.qr(rng.standard_normal((125, 2)))[0].T
        for residual in (
            base,
            residual_cosine * base + np.sqrt(1 - residual_cosine**2) * orthogonal,
        ):
            vectors.append(
                np.append(
                    np.sqrt(mean_cosine) * np.eye(3)[pair % topics],
                    np.sqrt(1 - mean_cosine) * residual,
                )
            )
    rows = list(enumerate(map(list, vectors)))
    compute_cosines = vector_duplicates._cosines
    comparisons = spark.sparkContext.accumulator(0)

    def count_comparisons(left, right, row, column):
        comparisons.add(len(row))
        return compute_cosines(left, right, row, column)

    monkeypatch.setattr(vector_duplicates, "_cosines", count_comparisons)
    matched_ids = {
        row.vec_id
        for row in group_similar_vectors(
            make_df(spark, rows, EMBEDDINGS_SCHEMA)
        ).collect()
        if row.n_links
    }
    assert all(degree == 1 for _, degree, *_ in reference_vector_dedup(rows))
    assert (
        len(matched_ids) >= 0.95 * len(rows)
        and comparisons.value < len(rows) * (len(rows) - 1) / 2 / 5
    )


def test_shared_pivot_counts_are_exact_for_common_and_rare_pivots():
    rng = np.random.default_rng(4)
    weights = 1 / np.arange(1, 301)
    pivots = np.array(
        [rng.choice(300, 9, False, weights / weights.sum()) for _ in range(110)]
    )
    left, right = pivots[:40], pivots[40:]
    left[::3, 2:4] = right[::4, :2] = -1
    assert count_shared_pivots(left, right).tolist() == [
        [len({*a} & {*b} - {-1}) for b in right] for a in left
    ]


def test_groups_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1e37]),
        (21, [1e-40, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [-1.0, 0.0]), *enumerate(invalid_vectors)]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
    ]
    assert to_multiset(
        group_similar_vectors(
            with_clashing_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
        )
    ) == to_multiset(expected)


def test_empty_embeddings_table_returns_no_groups(spark):
    assert group_similar_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
