"""Test the profile, nearest-neighbour, clustering and PageRank recommenders against dense NumPy references."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from nextpick.operators import neighbours, shelves
from nextpick.operators.recommender import ProfileRecommender
from nextpick.operators.segments import segment_users
from nextpick.operators.shelves import recommend_unread
from nextpick.operators.walk import compute_pagerank
from nextpick.plans import articles, comparisons, films
from nextpick.sources.tables import read_table
from tests.awkward_tables import tables as awkward_tables
from tests.helpers import (
    START_TIME,
    to_multiset,
    make_df,
    make_hit,
    make_session,
    measure_shuffle_bytes,
    append_input_file,
)


def make_sparse_df(spark, matrix: np.ndarray, schema: str):
    entries = [
        (row, column, float(matrix[row, column]))
        for row, column in np.argwhere(matrix).tolist()
    ]
    return make_df(spark, entries, schema)


def reference_top_k(scores: np.ndarray, k: int) -> list[tuple]:
    """Return ``(row, column, score, rank)`` for each row's top ``k`` scores, dropping non-finite ones."""
    top_indices = np.argsort(-scores, kind="stable")[:, :k]
    entries = [
        (row, column, scores[row, column], rank + 1)
        for (row, rank), column in np.ndenumerate(top_indices)
    ]
    return [entry for entry in entries if np.isfinite(entry[2])]


def test_film_recommendations_match_hand_computed_example(spark, tmp_path):
    # Genre flags for six films across five genres, and ratings from six viewers.
    genre_flags = [
        [1, 1, 0, 0, 1],
        [1, 1, 0, 0, 0],
        [0, 0, 1, 1, 0],
        [1, 0, 1, 1, 0],
        [0, 0, 0, 0, 1],
        [1, 0, 0, 0, 1],
    ]
    rating_matrix = [
        [4, 6, 8, 0, 0, 0],
        [0, 0, 10, 0, 8, 3],
        [0, 6, 0, 0, 3, 7],
        [10, 9, 0, 5, 0, 2],
        [5, 4, 3, 2, 1],
        [0] * 6,
    ]
    append_input_file(
        tmp_path,
        "films",
        [(n, n, f"Film {n}", row, None) for n, row in enumerate(genre_flags)],
    )
    append_input_file(tmp_path, "genres", list(enumerate("ABCDE")))
    append_input_file(tmp_path, "viewers", [(0, "First")])
    append_input_file(tmp_path, "rating_matrix", list(enumerate(rating_matrix)))

    recommendations = sorted(
        films.recommend_films_from_matrix(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    )
    assert tuple(recommendations[0]) == (0, 1, "First", 3, "Film 3", 0.65)
    assert [row["film_id"] for row in recommendations] == [3, 5, 3, 0, 0, 3, 4, 2, 5, 0]
    expected_scores = [
        26 / 40,
        14 / 40,
        23 / 34,
        14 / 34,
        1,
        13 / 29,
        12 / 67,
        10 / 67,
        17 / 36,
        0,
    ]
    assert [row["score"] for row in recommendations] == expected_scores
    genre_rankings = (
        spark.read.parquet(f"{tmp_path}/out/viewer_genres")
        .orderBy("viewer_id", "place")
        .collect()
    )
    assert "".join(row["genre_name"] for row in genre_rankings) == "".join(
        ["ABCDE", "ECDAB", "AEBCD", "ABECD", "ABECD"]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/misshapen_rating_lists")
    ) == to_multiset([(4, 5, 6)])


@pytest.mark.parametrize(("features", "cells_per_block"), [(6, 7), (700, 10_000)])
def test_profile_recommender_matches_dense_matrix_products(
    either_spark, features, cells_per_block
):
    rng = np.random.default_rng(4)
    ratings = rng.integers(1, 6, (25, 30)) * (rng.random((25, 30)) < 0.12)
    ratings[0, 1:] = ratings[1:, 3] = 2
    ratings[:, 0] = 0
    item_features = rng.choice([0, 0, 0, 0, 1, 1, 0.5], (30, features))
    item_features[3], item_features[5, 0] = 0, -1
    weights = ratings @ item_features
    totals = weights.sum(axis=1, keepdims=True)
    scores = np.where(
        totals != 0,
        weights @ item_features.T / np.where(totals != 0, totals, 1),
        -np.inf,
    )
    zeroed_scores = np.where((ratings > 0) & (totals != 0), 0, scores)
    unrated_scores = np.where(ratings > 0, -np.inf, scores)

    recommender = ProfileRecommender(
        make_sparse_df(
            either_spark, ratings, "user_id long, item_id long, rating double"
        ),
        either_spark.range(30).selectExpr("id as item_id", "10 * id as item_no"),
        make_sparse_df(
            either_spark, item_features, "item_id long, feature_id long, value double"
        ),
        cells_per_block,
    )
    assert to_multiset(recommender.score_items()) == to_multiset(
        [
            (*entry[:3], zeroed_scores[entry[:2]])
            for entry in reference_top_k(scores, 30)
        ]
    )
    assert (
        recommender.score_items().rdd.getNumPartitions()
        == either_spark.sparkContext.defaultParallelism
    )
    assert to_multiset(recommender.top_k_items(4)) == to_multiset(
        reference_top_k(zeroed_scores, 4)
    )
    assert to_multiset(recommender.top_k_items(4, rated="drop")) == to_multiset(
        reference_top_k(unrated_scores, 4)
    )
    top_users = recommender.top_k_users(3).select(
        "item_id", "user_id", "score", "place"
    )
    assert to_multiset(top_users) == to_multiset(
        reference_top_k(np.where(unrated_scores > 0, unrated_scores, -np.inf).T, 3)
    )

    targets = {
        user: (item, rank)
        for user, item, _, rank in reference_top_k(unrated_scores, 30)
        if rank <= user + 1
    }
    holdout_df = make_df(
        either_spark,
        [(user, item) for user, (item, _) in targets.items()],
        "user_id long, item_id long",
    )
    assert dict(recommender.places(holdout_df).collect()) == {
        user: rank for user, (_, rank) in targets.items()
    }


def test_film_jobs_handle_thousands_of_genres(spark, tmp_path):
    film_genres = [2000, 0, 1000]
    data_dir = str(tmp_path)
    append_input_file(
        tmp_path,
        "films",
        [
            (n, n, None, np.eye(2001)[genre_no].tolist(), None)
            for n, genre_no in enumerate(film_genres)
        ],
    )
    append_input_file(
        tmp_path, "genres", [(genre_no, f"g{genre_no}") for genre_no in range(2001)]
    )
    append_input_file(tmp_path, "viewers", [])
    append_input_file(
        tmp_path,
        "film_ratings",
        [(n, n, n, 5.0, START_TIME, START_TIME) for n in range(3)],
    )
    append_input_file(
        tmp_path, "rating_matrix", list(enumerate((5 * np.eye(3)).tolist()))
    )

    for job in (films.recommend_films, films.recommend_films_from_matrix):
        assert job(spark, data_dir).count() == 6
    ranking = (
        films.rank_viewer_genres(spark, data_dir)
        .filter("viewer_id = 0")
        .orderBy("place")
        .collect()
    )
    assert [row["genre_name"] for row in ranking] == [
        f"g{genre_no}" for genre_no in (2000, *range(2000))
    ]
    assert sorted(
        row[1:] for row in films.cluster_viewer_profiles(spark, data_dir).collect()
    ) == [(0, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize(("k", "slots_per_section"), [(1, 1000), (3, 1000), (3, 2)])
def test_recommend_unread_matches_brute_force_scoring(
    spark, monkeypatch, k, slots_per_section
):
    monkeypatch.setattr(shelves, "SLOTS_PER_SECTION", slots_per_section)
    rng = np.random.default_rng(k)
    names = [None, "", "a", "b", "c", "d"]
    attributes = np.column_stack([rng.integers(0, 4, 60), rng.integers(0, 6, 60)])
    item_features = np.hstack(
        [attributes[:, [column]] == np.arange(1, 6) for column in (0, 1)]
    )
    ratings = rng.integers(1, 3, (80, 60)) * (
        rng.random((80, 60)) < np.linspace(0.1, 1, 80)[:, None] ** 3
    )
    weights = ratings @ item_features
    scores = (
        weights @ item_features.T / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    )

    rows = [
        (content_id, names[category], names[author])
        for content_id, (category, author) in enumerate(attributes)
    ]
    catalogue = make_df(spark, rows, "content_id long, category string, author string")
    recommendations = recommend_unread(
        make_sparse_df(
            spark, ratings, "visitor_id long, content_id long, rating double"
        ),
        catalogue,
        k,
    )
    expected = reference_top_k(
        np.where((ratings == 0) & (scores > 0), scores, -np.inf), k
    )
    assert to_multiset(
        recommendations.select("visitor_id", "content_id", "score", "place")
    ) == to_multiset(expected)


@pytest.mark.parametrize("slots_per_section", [1000, 2])
def test_recommend_unread_does_not_shuffle_all_author_categories_per_visitor(
    spark, monkeypatch, slots_per_section
):
    monkeypatch.setattr(shelves, "SLOTS_PER_SECTION", slots_per_section)
    num_visitors = 2_000
    article_rows = [
        (content_id, f"c{content_id}", "author") for content_id in range(50)
    ]
    catalogue = make_df(
        spark, article_rows, "content_id long, category string, author string"
    )
    ratings = spark.range(num_visitors).selectExpr(
        "id AS visitor_id", "id % 50 AS content_id", "1L AS rating"
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: recommend_unread(ratings, catalogue, 2))
        < 1000 * num_visitors
    )


def test_backtest_shuffle_is_bounded_when_author_has_many_categories(spark, tmp_path):
    def make_visit(visit_id):
        day = 25 * (visit_id % 2)
        article_ids = [visit_id % 50, (visit_id + 1) % 50]
        hits = [
            make_hit(
                n, n, f"a{article_id}", category=f"c{article_id}", author_list="author"
            )
            for n, article_id in enumerate(article_ids, start=1)
        ]
        return make_session(visit_id, str(visit_id // 2), hits, day, 24 * day)

    visits = [make_visit(visit_id) for visit_id in range(4_000)]
    for name, rows in (awkward_tables() | {"web_sessions": visits}).items():
        append_input_file(tmp_path, name, rows)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: comparisons.backtest_article_recommenders(spark, str(tmp_path))
    )
    assert 0 < shuffle_bytes < 1000 * len(visits)


def test_exact_neighbours_across_blocks_with_duplicate_and_zero_vectors(either_spark):
    vectors = np.random.default_rng(1).normal(size=(60, 5))
    vectors[30:50], vectors[50], vectors[51] = vectors[7], 2 * vectors[7], 0
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    similarities = (unit_vectors @ unit_vectors.T).round(9)
    similarities[51] = similarities[:, 51] = similarities[np.diag_indices(60)] = -np.inf

    vectors_df = make_df(
        either_spark,
        list(enumerate(vectors.tolist())),
        "item_id long, vector array<double>",
    )
    actual = neighbours.nearest_neighbours(vectors_df, 3, items_per_block=10).collect()
    assert {tuple(row)[:3]: row["similarity"] for row in actual} == pytest.approx(
        {
            (item, rank, neighbour): similarity
            for item, neighbour, similarity, rank in reference_top_k(similarities, 3)
        }
    )


def test_approximate_neighbours_recall_with_oversized_clusters(
    spark_without_broadcasts,
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + rng.normal(
        scale=0.3, size=(900, 8)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_pairs = {
        entry[:2]
        for entry in reference_top_k(unit_vectors @ unit_vectors.T - 9 * np.eye(900), 5)
    }
    vectors_df = make_df(
        spark_without_broadcasts,
        list(enumerate(vectors.tolist())),
        "item_id long, vector array<double>",
    )
    approx_pairs = to_multiset(
        neighbours.approximate_neighbours(vectors_df, 5, items_per_block=20).select(
            "item_id", "similar_id"
        )
    )
    assert max(approx_pairs.values()) == 1 and len(
        exact_pairs & set(approx_pairs)
    ) >= 0.9 * len(exact_pairs)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_similar_articles_are_close_to_exact_results(
    spark, data_root, awkward_dir, tables
):
    data_dir = f"{data_root}/sf0.01" if tables == "sample" else awkward_dir
    exact = (
        articles.similar_articles_by_title(spark, data_dir).orderBy("place").collect()
    )
    min_similarity = {row["content_id"]: row["similarity"] for row in exact}
    approx = (
        articles.approx_similar_articles(spark, data_dir)
        .orderBy("content_id", "place")
        .collect()
    )
    assert sum(
        row["similarity"] >= min_similarity[row["content_id"]] - 1e-6 for row in approx
    ) >= 0.9 * len(exact)
    for prev_row, row in zip(approx, approx[1:]):
        assert row["place"] == 1 or (
            row["place"] == prev_row["place"] + 1
            and row["similarity"] <= prev_row["similarity"]
        )
    assert to_multiset(approx) == to_multiset(
        articles.approx_similar_articles(spark, data_dir)
    )


def reference_stationary_distribution(transitions: Counter) -> dict[str, float]:
    nodes = sorted({node for edge in transitions for node in edge})
    counts = np.array(
        [[transitions[source, target] for target in nodes] for source in nodes], float
    )
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0]))


def test_article_pagerank_matches_reference_on_edge_cases(spark, awkward_dir):
    pairs = to_multiset(
        read_table(spark, awkward_dir, "example_rows").select(
            "content_id", "next_content_id"
        )
    )
    transitions = Counter(
        {
            pair: count
            for pair, count in pairs.items()
            if all(pair) and pair[0] != pair[1]
        }
    )
    pagerank_df = articles.article_walk_rank(spark, awkward_dir)
    assert dict(pagerank_df.collect()) == pytest.approx(
        reference_stationary_distribution(transitions), rel=1e-10
    )


def test_pagerank_across_partitions_with_hub_and_dangling_node(
    spark_without_broadcasts,
):
    edges = np.random.default_rng(3).integers(0, 12, (200, 2)).astype(str).tolist()
    transitions = Counter(
        [
            *map(tuple, edges),
            *((source, "hub") for source, _ in edges[:90]),
            ("hub", "dead end"),
        ]
    )
    rows = [(*edge, count) for edge, count in transitions.items()]
    transitions_df = make_df(
        spark_without_broadcasts,
        rows,
        "content_id string, next_content_id string, transitions long",
    )
    pagerank_df = compute_pagerank(transitions_df, edges_per_part=4)
    assert pagerank_df.rdd.getNumPartitions() == 3
    assert dict(pagerank_df.collect()) == pytest.approx(
        reference_stationary_distribution(transitions), rel=1e-10
    )
    assert compute_pagerank(transitions_df.limit(0)).count() == 0


def test_viewer_segments_converge_and_beat_top_genre_baseline(
    spark, spark_without_broadcasts, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    assignments = (
        films.cluster_viewer_profiles(spark, data_dir, str(tmp_path))
        .orderBy("viewer_id")
        .collect()
    )
    weights = (
        films.rank_viewer_genres(spark, data_dir)
        .orderBy("viewer_id", "genre_no")
        .collect()
    )
    vectors = np.array([row["weight"] for row in weights]).reshape(len(assignments), -1)
    segments = np.array([row["segment_no"] for row in assignments])

    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(vectors)), segments]
    np.testing.assert_allclose(
        [row["squared_distance"] for row in assignments], assigned_distances, atol=1e-12
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    summary = spark.read.parquet(f"{tmp_path}/segments").orderBy("segment_no").collect()
    assert [row["viewers"] for row in summary] == np.bincount(segments).tolist()
    np.testing.assert_allclose(
        [row["mean_profile"] for row in summary], centroids, atol=1e-12
    )

    top_genres = vectors.argmax(axis=1)
    baseline = np.where(
        np.isin(top_genres, np.argsort(-np.bincount(top_genres), kind="stable")[:7]),
        top_genres,
        -1,
    )
    assert assigned_distances.sum() <= sum(
        vectors[baseline == group].var(axis=0).sum() * (baseline == group).sum()
        for group in set(baseline)
    )
    rerun_assignments = (
        films.cluster_viewer_profiles(spark_without_broadcasts, data_dir)
        .orderBy("viewer_id")
        .collect()
    )
    assert [row["segment_no"] for row in rerun_assignments] == segments.tolist()


@pytest.mark.parametrize("distinct", [0, 1, 3, 9])
def test_segment_count_is_capped_by_distinct_profiles(spark, distinct):
    vectors = np.array(
        [[0.9 - n / 50, 0.1 + n / 50] for n in range(distinct)] * 3
    ).reshape(-1, 2)
    weights = make_sparse_df(
        spark, vectors, "user_id long, feature_id long, weight double"
    )
    assignments, summary = segment_users(
        weights, spark.range(2).toDF("feature_id"), segments=5
    )
    profile_segments = {
        (row["user_id"] % distinct, row["segment_no"]) for row in assignments.collect()
    }
    assert len(profile_segments) == distinct
    assert (
        {segment for _, segment in profile_segments}
        == set(range(summary.count()))
        == set(range(min(distinct, 5)))
    )
