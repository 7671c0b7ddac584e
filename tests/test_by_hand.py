"""Test jobs against hand-computed results, using inputs that cover ties, nulls and empty strings."""

from __future__ import annotations

import hashlib
import math
from datetime import timedelta

import numpy as np
import pytest

from nextpick.network.layers import Shape
from nextpick.plans import (
    articles,
    audits,
    comparisons,
    examples,
    film_history,
    films,
    predictions,
)
from tests.helpers import (
    START_TIME,
    to_multiset,
    make_hit,
    make_session,
    append_input_file,
)

# The network returns these logits for every article, except that category 'Sport' raises the last logit to 4.
CLASSES = ["b", "a", "Unknown", *(f"c{index}" for index in range(3, 12))]
LOGITS = [2, 2, 1, 0, 0, 0, 0, 0, 0, 0, 0, -1]
SPORT_LIFT = 5

EXAMPLES = [
    (1, "v", "a", "Sport", "red red  blue", "Ann", 10, "c11"),
    (2, "v", "a", "Sport", "red red  blue", "Ann", 20, "a"),
    (3, "", "new", "", "Red red, x\tred Red", None, None, "a"),
    (4, " ", None, None, "", "", -3, ""),
    (5, None, "", "Unknown", None, "Bo", None, "c11"),
    (6, "Unknown", "b", "News", "Red", "Ann", None, "no class"),
]


def softmax_denominator(lift: float) -> float:
    return sum(map(math.exp, LOGITS[:-1])) + math.exp(LOGITS[-1] + lift)


def hash_bucket(text: str, num_buckets: int) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16) % num_buckets


def assert_rows(actual_df, expected) -> None:
    assert sorted(map(tuple, actual_df.collect()), key=repr) == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]


@pytest.fixture
def site(tmp_path):
    """Write the model, two word vectors and the examples, and return a function that appends sessions."""
    shape = Shape(len(CLASSES), 1, 1)
    content_embedding, author_embedding, hidden1, hidden2, hidden3, output = tensors = (
        shape.views(np.zeros(shape.size))
    )
    content_embedding[:, :-1], author_embedding[:, :-1] = np.arange(13)[
        :, None
    ] + np.arange(10) / 16, [[1, 2, 3], [4, 5, 6]]
    hidden1[0, 13] = hidden2[0, 0] = hidden3[0, 0] = 1
    output[:, -1], output[-1, 0] = LOGITS, SPORT_LIFT
    units = (
        (name, *unit)
        for name, tensor in zip(shape.tensors, tensors)
        for unit in enumerate(tensor.tolist())
    )
    append_input_file(
        tmp_path,
        "model_weights",
        [(name, row_no, unit[:-1], unit[-1]) for name, row_no, unit in units],
    )
    lines = [("content_ids.txt", *line) for line in enumerate(CLASSES)]
    append_input_file(
        tmp_path,
        "vocabulary_lines",
        [*lines, ("categories.txt", 0, "Sport"), ("authors.txt", 0, "Ann")],
    )
    append_input_file(
        tmp_path,
        "word_vectors",
        [("red", np.eye(50)[0].tolist()), ("Unknown", np.eye(50)[1].tolist())],
    )
    append_input_file(tmp_path, "example_rows", EXAMPLES)

    def append_sessions(*sessions) -> str:
        append_input_file(tmp_path, "web_sessions", list(sessions))
        return str(tmp_path)

    return append_sessions


def test_dimension_audit(spark, site):
    hits = [
        make_hit(1, 0, extra=[(1, "x"), (1, "x"), (2, None), (None, "stray")]),
        make_hit(2, 0, extra=[(1, "x"), (1, ""), (1, None)]),
        make_hit(3, 0, kind="EVENT", extra=[(3, "y")]),
    ]
    audit_df = audits.dimension_audit(spark, site(make_session(1, None, hits)))
    assert to_multiset(audit_df) == to_multiset(
        [(1, 5, 1, 2, 1, 2), (2, 1, 1, 0, 0, 0)]
    )


def test_vocabulary_drift(spark, site):
    session = make_session(
        1,
        None,
        [
            make_hit(1, 0, "a", category="sport", author_list="Ann,Bo"),
            make_hit(2, 0, "", category="x\ny"),
        ],
    )
    drift_df = audits.vocabulary_drift(
        spark,
        site(
            session, session, make_session(2, "v", [make_hit(1, 0, author_list=",Bo")])
        ),
    )
    expected = [
        ("content_ids", name, "gone", line_no, 0)
        for line_no, name in enumerate(CLASSES)
        if name != "a"
    ]
    expected += [
        ("content_ids", "a", "kept", 1, 2),
        ("content_ids", "", "new", None, 2),
    ]
    expected += [
        ("categories", "Sport", "gone", 0, 0),
        ("categories", "sport", "new", None, 2),
    ]
    assert to_multiset(drift_df) == to_multiset(
        [*expected, ("authors", "Ann", "kept", 0, 2)]
    )


def test_top_transitions(spark, site):
    data_dir = site(
        make_session(
            1,
            "v",
            [
                make_hit(1, 0, "landing"),
                make_hit(2, 1, "a"),
                make_hit(3, 3, "a"),
                make_hit(4, 5, "a"),
                make_hit(5, None, "x"),
            ],
        ),
        make_session(2, "v", [make_hit(1, 1, "b"), make_hit(2, 6, "")]),
        make_session(3, None, [make_hit(1, 1, "a"), make_hit(2, 2, "b")]),
    )
    expected = [("a", 1, "", 1, 1 / 3), ("a", 2, "a", 1, 1 / 3), ("b", 1, "a", 1, 1.0)]
    assert to_multiset(
        articles.top_article_transitions(spark, data_dir, k=2)
    ) == to_multiset(expected)


def test_example_field_profile(spark, site):
    expected = [
        ("visitor_id", 2, 4, 3),
        ("content_id", 2, 4, 3),
        ("category", 2, 4, 3),
        ("title", 2, 4, 3),
    ]
    expected = [
        (*row, None)
        for row in [*expected, ("author", 2, 4, 2), ("next_content_id", 1, 5, 3)]
    ]
    assert to_multiset(audits.example_field_profile(spark, site())) == to_multiset(
        [*expected, ("months_since_epoch", 3, 3, 3, 9.0)]
    )


def test_hash_bucket_collisions(spark, site):
    content_id_counts = {"a": 2, "new": 1, "Unknown": 2, "b": 1}
    author_counts = {"Ann": 3, "Unknown": 2, "Bo": 1}
    expected = []
    for field, num_buckets, counts in [
        ("content_id", 13, content_id_counts),
        ("author", 2, author_counts),
    ]:
        for value, count in counts.items():
            same_bucket_counts = [
                n
                for other, n in counts.items()
                if hash_bucket(other, num_buckets) == hash_bucket(value, num_buckets)
            ]
            expected.append(
                (
                    field,
                    value,
                    hash_bucket(value, num_buckets),
                    count,
                    len(same_bucket_counts) - 1,
                    sum(same_bucket_counts) - count,
                )
            )
    assert to_multiset(audits.hash_bucket_collisions(spark, site())) == to_multiset(
        expected
    )


def test_missing_title_words(spark, site):
    expected = [
        ("blue", 2, 2, 1),
        ("Red", 3, 2, 2),
        ("red,", 1, 1, 1),
        ("x\tred", 1, 1, 1),
    ]
    assert to_multiset(audits.missing_title_words(spark, site())) == to_multiset(
        expected
    )


def test_id_embeddings(spark, site):
    imputed_values = zip(
        ["a", "a", "new", "Unknown", "Unknown", "b"],
        ["Ann", "Ann", "Unknown", "Unknown", "Bo", "Ann"],
    )
    for row, (content_id, author) in zip(
        sorted(examples.embed_ids(spark, site()).collect()), imputed_values, strict=True
    ):
        assert row[1:3] == (hash_bucket(content_id, 13), hash_bucket(author, 2))
        assert row[3:] == (
            [row[1] + dim / 16 for dim in range(10)],
            [[1, 2, 3], [4, 5, 6]][row[2]],
        )


def test_title_embeddings(spark, site):
    rows = sorted(examples.embed_titles(spark, site()).collect())
    assert [row["known_tokens"] for row in rows] == [2, 2, 0, 1, 1, 0]
    expected = np.pad(
        [[math.sqrt(2), 0]] * 2 + [[0, 0], [0, 1], [0, 1], [0, 0]], [(0, 0), (0, 48)]
    )
    np.testing.assert_allclose([row["title_vector"] for row in rows], expected)


def test_top_ten_excludes_current_article_and_breaks_ties_by_class_index(spark, site):
    data_dir = site(
        make_session(
            1, None, [make_hit(1, 0, "b", category="Sport"), make_hit(2, 0, "")]
        )
    )
    rankings = {"b": ([11, *range(1, 10)], SPORT_LIFT), "": (range(10), 0)}
    expected = [
        (
            content_id,
            rank,
            CLASSES[class_index],
            math.exp(LOGITS[class_index] + lift * (class_index == 11))
            / softmax_denominator(lift),
        )
        for content_id, (class_indices, lift) in rankings.items()
        for rank, class_index in enumerate(class_indices, start=1)
    ]
    assert_rows(predictions.top_ten_next_articles(spark, data_dir), expected)


def test_metrics_by_category(spark, site):
    base_logsumexp = math.log(softmax_denominator(0))
    sport_logsumexp = math.log(softmax_denominator(SPORT_LIFT))
    expected = [
        ("Sport", True, 2, sport_logsumexp - 3, 0.5, 1),
        ("Unknown", False, 1, base_logsumexp - 2, 0, 1),
    ]
    assert_rows(
        predictions.evaluate_by_category(spark, site()),
        [*expected, ("Unknown", True, 2, base_logsumexp, 0, 0.5)],
    )


def test_recommendation_exposure(spark, site):
    counts = {
        "b": (4, 6, 0, 0),
        "a": (0, 6, 2, 0),
        "Unknown": (0, 6, 1, 0),
        "c9": (0, 4, 0, 0),
    }
    counts |= {"c10": (0, 0, 0, 0), "c11": (2, 2, 2, 1)}
    expected = [(name, *counts.get(name, (0, 6, 0, 0))) for name in CLASSES]
    assert to_multiset(
        predictions.recommendation_exposure(spark, site())
    ) == to_multiset(expected)


def test_only_category_ablation_changes_metrics(either_spark, site):
    baseline_loss = (
        2 * math.log(softmax_denominator(SPORT_LIFT))
        + 3 * math.log(softmax_denominator(0))
        - (4 + 2 + 2 + 1 - 1)
    ) / 5
    expected = [
        (block, 5, baseline_loss, 0.2, 0.8, 0)
        for block in ("none", "content", "author", "title", "cross")
    ]
    # Two of five examples are 'Sport', so mean ablation adds 2 to every last logit, not enough to rank it first.
    ablated_row = (
        "category",
        5,
        math.log(softmax_denominator(2)) - (1 + 2 + 2 + 1 + 1) / 5,
        0,
        1,
        2,
    )
    assert_rows(
        comparisons.feature_block_importance(either_spark, site()),
        [*expected, ablated_row],
    )


def test_backtest_does_not_leak_future_data(spark, site):
    def make_news_session(visit_id, visitor_id, content_ids, day):
        titles = {"a": "red", "b": "red Unknown", "d": "Unknown"}
        hits = [
            make_hit(n, n, content_id, category="News", title=titles.get(content_id))
            for n, content_id in enumerate(content_ids, start=1)
        ]
        return make_session(visit_id, visitor_id, hits, day, 24 * day)

    past_sessions = [
        make_news_session(1, "v", "aab", 20),
        make_news_session(2, "w", "ad", 20),
    ]
    data_dir = site(
        *past_sessions,
        make_news_session(3, "v", "aade", 21),
        make_news_session(4, None, "eb", 21),
    )
    # The evaluated transitions are a -> d and d -> e for visitor 'v', and e -> b for an unknown visitor.
    expected = [
        ("network", 3, 2, 0, 3, 0),
        ("title", 3, 2, 1, 3, 1 / 3),
        ("transitions", 3, 1, 1, 2, 1 / 3),
    ]
    assert_rows(
        comparisons.backtest_article_recommenders(spark, data_dir),
        [*expected, ("profile", 3, 1, 1, 1, 1 / 3)],
    )


def test_rejected_lines_report_first_failed_check(spark, site, tmp_path):
    # Synthetic example lines; all but the first two are intentionally invalid.
    lines = [
        'v,a,,"x, ""y""",,640.0,b',
        ",,,,,,",
        "",
        'v,a"',
        "v,a,b",
        "v,a,,,,6.5,gone",
        "v,a,,,,,gone",
    ]
    append_input_file(
        tmp_path,
        "example_lines",
        [(line_id, "f", line) for line_id, line in enumerate(lines)],
    )
    reasons = enumerate(
        ["blank", "bad_quotes", "field_count", "bad_months", "unknown_label"], start=2
    )
    expected = [(line_id, "f", lines[line_id], reason) for line_id, reason in reasons]
    assert to_multiset(audits.validate_example_files(spark, site())) == to_multiset(
        expected
    )


def test_save_and_restore_preserves_tensor_shapes_and_sums(spark, site):
    shapes = {
        "content_embedding": (13, 10),
        "author_embedding": (2, 3),
        "hidden1": (200, 95),
        "hidden2": (100, 200),
    }
    shapes |= {"hidden3": (50, 100), "logits": (12, 50)}
    sums = [780 + 13 * 45 / 16, 21, 1, 1, 1, 11]
    expected = [
        (name, *shape, *shape, total)
        for (name, shape), total in zip(shapes.items(), sums)
    ]
    assert_rows(predictions.save_and_restore_model(spark, site()), expected)


def test_category_and_month_encoding(spark, site):
    codes = {1: (0, 0), 2: (0, 0), 3: (1, 7), 4: (1, 0), 5: (1, 7), 6: (1, 7)}
    cross_buckets = {
        example_id: hash_bucket(f"{category}_{month}", 30)
        for example_id, (category, month) in codes.items()
    }
    vectors = {
        example_id: (
            np.eye(2)[codes[example_id][0]].tolist(),
            np.eye(30)[cross_buckets[example_id]].tolist(),
        )
        for example_id in codes
    }
    expected = [
        (
            example_id,
            *codes[example_id],
            cross_buckets[example_id],
            *vectors[example_id],
        )
        for example_id in codes
    ]
    assert (
        sorted(map(tuple, examples.encode_category_and_month(spark, site()).collect()))
        == expected
    )


def test_recommendations_include_titles(spark, site, tmp_path):
    lines = [
        (1, "test_set-0", "v,a,Sport,,,,x"),
        (2, "test_set-1", "v,,,,,,"),
        (3, "training_set-0", "v,a,,,,,b"),
    ]
    append_input_file(tmp_path, "example_lines", lines)
    data_dir = site(
        make_session(
            1,
            None,
            [
                make_hit(1, 0, "a", title="A, a"),
                make_hit(2, 0, "b", title=""),
                make_hit(3, 0, "c11"),
            ],
        )
    )
    expected = [(1, "a", "A, a", "c11", None), (2, "Unknown", None, "b", "")]
    assert to_multiset(
        predictions.recommend_next_with_titles(spark, data_dir)
    ) == to_multiset(expected)


def test_recommends_unread_articles_by_category_and_author(spark, site):
    metadata = {
        "a": ("News", "Ann"),
        "b": ("News", "Bo"),
        "c": ("Sport", "Ann"),
        "d": ("News", "Ann"),
        "e": ("Art", None),
    }

    def make_page_views(content_ids):
        return [
            make_hit(
                1,
                0,
                content_id,
                category=metadata[content_id][0],
                author_list=metadata[content_id][1],
            )
            for content_id in content_ids
        ]

    data_dir = site(
        make_session(1, "v", make_page_views("aab")),
        make_session(2, "w", make_page_views("e")),
        make_session(3, None, make_page_views("cd")),
    )
    assert_rows(
        articles.recommend_articles_by_profile(spark, data_dir),
        [("v", 1, "d", 5 / 6), ("v", 2, "c", 2 / 6)],
    )


def test_visitor_recommendations_are_top_unread_articles_in_catalogue(
    either_spark, site
):
    data_dir = site(
        make_session(
            1,
            "v",
            [
                make_hit(2, None, "c3", category="Sport"),
                make_hit(None, 9, "a", title="A, a"),
            ],
        ),
        make_session(2, "w", [make_hit(1, 0, "new")], start_hour=1),
        make_session(
            3, "w", [make_hit(1, 0, content_id) for content_id in ("b", "c3", "c11")]
        ),
        make_session(
            4,
            "crawler",
            [make_hit(1, 0, content_id) for content_id in ("a", "b", "c3", "c11")],
        ),
        make_session(
            5, None, [make_hit(1, 0, "b", title="B"), make_hit(2, 0, "c4", "EVENT")]
        ),
    )
    expected = [
        (
            "v",
            1,
            "c3",
            None,
            "c11",
            None,
            math.exp(4) / softmax_denominator(SPORT_LIFT),
        ),
        ("v", 2, "c3", None, "b", "B", math.exp(2) / softmax_denominator(SPORT_LIFT)),
        ("w", 1, "new", None, "a", "A, a", math.exp(2) / softmax_denominator(0)),
    ]
    assert_rows(
        predictions.serve_visitor_recommendations(either_spark, data_dir), expected
    )


@pytest.fixture
def cinema(tmp_path):
    genre_flags = {40: [1, 0], 30: [1, 1], 20: [0, 1], 10: [1, 1], 50: [0, 0]}
    keywords = {
        40: ["sea", "sea", "", None],
        30: ["Sea", "sea"],
        20: ["Sea"],
        10: [],
        50: None,
    }
    rows = [
        (film_id, index, "" if index else None, genre_flags[film_id], keywords[film_id])
        for index, film_id in enumerate(genre_flags)
    ]
    append_input_file(tmp_path, "films", rows)
    append_input_file(tmp_path, "genres", [(0, "A"), (1, "B")])

    def append_ratings(*events) -> str:
        append_input_file(
            tmp_path,
            "film_ratings",
            [(*event, START_TIME, START_TIME) for event in events],
        )
        return str(tmp_path)

    return append_ratings


def test_rejected_ratings_report_first_failed_check(spark, cinema):
    events = [
        (1, None, None, None),
        (2, 1, None, 11.0),
        (3, 1, 99, None),
        (4, 1, 10, None),
        (5, 1, 10, math.nan),
    ]
    data_dir = cinema(
        *events, events[0], (6, 1, 10, -0.5), (7, 1, 10, 0.0), (8, 777, 10, 10.0)
    )
    reasons = ["no_viewer", "no_film", "unknown_film", "no_rating", "out_of_range"]
    expected = [
        (*event[:3], reason, 1 + (event[0] == 1))
        for event, reason in zip(events, reasons)
    ]
    assert to_multiset(audits.validate_ratings(spark, data_dir)) == to_multiset(
        [*expected, (6, 1, 10, "out_of_range", 1)]
    )


def test_explanations_break_contribution_ties_by_film_order(spark, cinema):
    data_dir = cinema(
        (1, 1, 40, 4.0),
        (2, 1, 30, 2.0),
        (3, 1, 50, 9.0),
        *((film_id, 2, film_id, 1.0) for film_id in (10, 20, 30)),
    )
    expected = [
        (1, 1, 10, 1, 40, None, 0.5, 2),
        (1, 2, 20, 0.25, 30, "", 0.25, 1),
        (2, 1, 40, 0.4, 30, "", 0.2, 2),
    ]
    assert_rows(films.explain_film_recommendations(spark, data_dir), expected)


def test_viewer_profiles_recommendations_and_audiences(spark, cinema):
    retracted_rating_events = (4, 2, 40, 3.0), (5, 2, 40, 0.0)
    data_dir = cinema(
        (1, 1, 40, 4.0),
        (2, 1, 30, 2.0),
        (3, 2, 20, 5.0),
        *retracted_rating_events,
        (6, 3, 50, 9.0),
    )
    assert_rows(
        films.viewer_genre_profiles(spark, data_dir),
        [(1, 0, 6, 0.75), (1, 1, 2, 0.25), (2, 1, 5, 1)],
    )
    expected_unrated = [
        (1, 1, 10, 1),
        (1, 2, 20, 0.25),
        (1, 3, 50, 0),
        (2, 1, 30, 1),
        (2, 2, 10, 1),
        (2, 3, 40, 0),
    ]
    assert_rows(
        films.recommend_unrated_films(spark, data_dir),
        [*expected_unrated, (2, 4, 50, 0)],
    )
    assert_rows(
        films.film_audiences(spark, data_dir),
        [(10, 1, 1, 1), (10, 2, 2, 1), (20, 1, 1, 0.25), (30, 1, 2, 1)],
    )
    expected_by_keywords = [
        (1, 1, 20, 0.25),
        (1, 2, 40, 0),
        (2, 1, 30, 1),
        (2, 2, 40, 0),
    ]
    assert_rows(
        films.recommend_films_by_keywords(spark, data_dir), expected_by_keywords
    )


def test_keyword_k_hot_encoding(spark, cinema):
    expected = [
        (40, "sea", 1, 1),
        (30, "Sea", 0, 1),
        (30, "sea", 1, 1),
        (20, "Sea", 0, 1),
    ]
    assert to_multiset(films.film_keywords_k_hot(spark, cinema())) == to_multiset(
        expected
    )


def test_score_all_films_from_rating_matrix(spark, cinema, tmp_path):
    append_input_file(
        tmp_path,
        "rating_matrix",
        [(7, [4, 2, 0, 11, None, 5]), (8, [0, 0, 0, 0, 9]), (9, None)],
    )
    expected = [
        (7, 40, 0.75, 0),
        (7, 30, 1, 0),
        (7, 20, 0.25, 0.25),
        (7, 10, 1, 1),
        (7, 50, 0, 0),
    ]
    assert_rows(films.score_all_films(spark, cinema()), expected)


def test_hit_rate_at_k_for_held_out_films(spark, cinema):
    data_dir = cinema(
        (1, 1, 40, 4.0),
        (2, 1, 30, 2.0),
        (3, 2, 20, 5.0),
        (4, 3, 40, 1.0),
        (5, 3, 20, 1.0),
    )
    expected = [(1, 2, 1, 0.5), (2, 2, 1, 0.5), (10, 2, 2, 1), (100, 2, 2, 1)]
    assert_rows(films.evaluate_film_recommendations(spark, data_dir), expected)


def test_history_handles_updates_retractions_late_ratings_and_partial_days(
    spark, cinema, tmp_path
):
    def to_date(day_offset):
        return (
            None
            if day_offset is None
            else (START_TIME + timedelta(days=day_offset)).date()
        )

    def update_history(*events):
        rows = [
            (
                event_id,
                1,
                *fields[:2],
                *(START_TIME + timedelta(days=n) for n in fields[2:]),
            )
            for event_id, *fields in events
        ]
        append_input_file(tmp_path, "film_ratings", rows)
        return to_multiset(
            film_history.film_recommendation_history(
                spark, str(tmp_path), f"{tmp_path}/out"
            )
        )

    def make_expected_history(*intervals):
        return to_multiset(
            [
                (1, rank, to_date(start), to_date(end), film_id, score)
                for rank, start, end, film_id, score in intervals
            ]
        )

    # Each event is (event ID, film ID, rating, day rated, day received).
    events = [
        (1, 40, 4.0, 0, 0),
        (2, 20, 4.0, 1, 1),
        (3, 30, 2.0, 2, 2),
        (4, 30, 0.0, 3, 3),
        (5, 30, 9.0, 2, 4),
    ]
    events += [
        (6, 40, 0.0, 5, 5),
        (7, 20, 0.0, 5, 5),
        (8, 20, 1.0, 6, 6),
        (9, 30, 1.0, 7, 7),
    ]
    past_intervals = [
        (1, 0, 2, 30, 1),
        (1, 2, 3, 10, 1),
        (1, 3, 5, 30, 1),
        (2, 0, 2, 10, 1),
        (2, 2, 3, 40, 0),
        (2, 3, 5, 10, 1),
    ]
    recent_intervals = [
        (1, 6, 7, 30, 1),
        (2, 6, 7, 10, 1),
        (1, 7, None, 10, 1),
        (2, 7, None, 40, 1 / 3),
    ]
    assert update_history(*events) == make_expected_history(
        *past_intervals, *recent_intervals
    )
    # The remaining data for the latest day reverts its change; a late file for an earlier day applies to the latest day.
    assert update_history((10, 30, 0.0, 7, 7)) == make_expected_history(
        *past_intervals, (1, 6, None, 30, 1), (2, 6, None, 10, 1)
    )
    history_with_late_data = update_history((11, 10, 1.0, 1, 1), events[0])
    assert history_with_late_data == make_expected_history(
        *past_intervals, (1, 6, None, 30, 1), (2, 6, 7, 10, 1), (2, 7, None, 40, 1 / 3)
    )
