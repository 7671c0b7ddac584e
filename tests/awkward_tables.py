"""Small input tables that cover edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import numpy as np

from nextpick.network.layers import Shape
from tests.helpers import START_TIME, append_input_file

TEXTS = [
    "",
    " ",
    "a,b",
    ",lead",
    '"',
    'say "hi"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    '\\"',
    "#hash",
    "\ttab ",
]
TEXTS += [
    "\ufeffmarked",
    "NULL",
    "Unknown",
    "\uff5e",
    "\U0001f600",
    "line\u2028sep",
    "nul\x00l",
    "Ä",
    "A\u0308",
]
IDS = [
    *map(str, range(1, 12)),
    "007",
    "",
    " 1",
    "Unknown",
    "two\nlines",
    "\ufeff1",
    "\uff5e",
    "\U0001f600",
    'q",',
]
WORDS = ["red", "Red", "green", "blue", "anti-red", "Unknown", "grün"]
TITLES = [
    "red green",
    "green  red",
    "red, blue",
    "red anti-red",
    "blue\tred",
    "grün " * 400 + "Red",
    "nothing known",
]
DATES = [
    "2021.11.28",
    "2021.5",
    "2021.5.3",
    "03.05.2021",
    " 99 . 1",
    "2021",
    "2021-05-03",
    "2021.13.01",
    "0.1",
    "",
]
DATES += [
    "12345.1",
    "00001.1",
    "2021.0",
    "+21.5",
    "2021.\t5",
    "\u0662\u0660\u0662\u0661.\u0665",
    "2021.5\n",
]
DATES += ["2021.123", ".5", "2030.1.1"]
CATEGORIES = ["News", "Sport"]
AUTHORS = ["Ann", "Bo", "None"]
CLASSES = [*map(str, range(12, 0, -1)), "Unknown", "\uff5e"]

SHAPE = Shape(len(CLASSES), len(CATEGORIES), len(AUTHORS))
GROWING_TABLES = (
    "web_sessions",
    "example_lines",
    "example_rows",
    "viewers",
    "film_ratings",
    "rating_matrix",
)


def write_input_tables(data_dir: Path, empty: tuple[str, ...] = ()) -> str:
    """Write all input tables, using three files for each of ``GROWING_TABLES``. Tables in ``empty`` get no rows."""
    for name, rows in tables().items():
        num_files = 3 if name in GROWING_TABLES else 1
        for file_index in range(num_files):
            append_input_file(
                data_dir, name, [] if name in empty else rows[file_index::num_files]
            )
    return str(data_dir)


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    examples = [_random_example(rng) for _ in range(150)]
    examples += examples[:1] * 75
    vocabularies = {
        "content_ids.txt": CLASSES,
        "categories.txt": CATEGORIES,
        "authors.txt": AUTHORS,
    }
    return {
        "web_sessions": _random_sessions(rng),
        "example_rows": [
            (3 * index - 20, *example) for index, example in enumerate(examples)
        ],
        "example_lines": _lines(rng, examples),
        "vocabulary_lines": [
            (name, *line)
            for name, lines in vocabularies.items()
            for line in enumerate(lines)
        ],
        "word_vectors": _make_word_vectors(),
        "model_weights": _make_weights(),
        "viewers": [
            (viewer_id, rng.choice([None, *TEXTS])) for viewer_id in range(2, 25)
        ],
        "genres": [
            (4, "Unused"),
            (0, "Heist"),
            (1, "Fable"),
            (3, "Dance"),
            (9, "Beyond the flags"),
        ],
        "films": _films(rng),
        "film_ratings": _random_rating_log(rng),
        "rating_matrix": _random_rating_matrix(rng),
    }


def _random_value(rng: random.Random, typical_values: list, edge_cases: list = TEXTS):
    return (
        rng.choice(typical_values)
        if rng.random() < 0.7
        else rng.choice([None, None, *edge_cases])
    )


def _random_hit(rng: random.Random, hit_number: int) -> tuple | None:
    dimension_values = {
        10: IDS,
        7: CATEGORIES,
        6: TITLES,
        2: ["Ann", "Ann, Bo", "Bo,Ann", "Cy", "News"],
        4: DATES,
        3: ["x"],
    }
    dimensions = [
        (index, _random_value(rng, values, IDS if index == 10 else TEXTS))
        for index, values in dimension_values.items()
    ]
    dimensions += rng.choice(
        [
            [],
            [],
            [(10, "10"), (10, "9"), (10, "9")],
            [None, (None, "stray")],
            [(7, None), dimensions[1]],
        ]
    )
    rng.shuffle(dimensions)
    hit_time = _random_value(
        rng, list(range(10, 90, 10)), [0, 0, -5, -4_000_000, 90_000_000]
    )
    fields = (
        hit_number or None,
        _random_value(rng, ["PAGE"], ["PAGE"] * 6 + ["EVENT", "page"]),
        hit_time,
        "/",
    )
    return (
        None
        if rng.random() < 0.03
        else (*fields, dimensions if rng.random() < 0.93 else rng.choice([None, []]))
    )


def _random_sessions(rng: random.Random) -> list[tuple]:
    rows = []
    for visit_id in range(70):
        # The visits span the start of daylight saving time in North America.
        visit_start = START_TIME + timedelta(days=9, minutes=rng.randrange(300))
        hits = [_random_hit(rng, hit_number) for hit_number in range(rng.randrange(9))]
        for export_day in rng.sample(range(9, 22), rng.choice([1, 1, 2, 3])):
            visitor_id = _random_value(
                rng,
                ["crawler", "crawler", "01", "1", "2", "3"],
                ["", "4", "5", "6", "\ufeff7"],
            )
            exported_hits = (
                rng.sample(hits, len(hits))[rng.choice([0, 0, 2]) :]
                if rng.random() < 0.95
                else None
            )
            rows.append(
                (
                    visit_id,
                    visitor_id,
                    visit_start,
                    START_TIME + timedelta(days=export_day),
                    "phone",
                    exported_hits,
                )
            )
    rows += rows[:10] + rows[5:6] * 20
    rng.shuffle(rows)
    return rows


def _random_example(rng: random.Random) -> tuple:
    texts = [
        _random_value(rng, values)
        for values in (["1", "11", "crawler"], IDS, CATEGORIES, TITLES, AUTHORS)
    ]
    return (
        *texts,
        _random_value(rng, [399, 400, 523, 640, 680], [-23_000, 999_999_999]),
        _random_value(rng, CLASSES),
    )


def _lines(rng: random.Random, examples: list[tuple]) -> list[tuple]:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        should_quote = rng.random() < 0.1 or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    malformed_lines = [
        "",
        " ",
        "a,b,c",
        "a,b,c,d,e,1,2,3",
        'a,b"c,d,e,f,1,2',
        'a,"b" ,c,d,e,1,2',
        'a,"b,c,d,e,1,2',
        '"',
    ]
    month_texts = ["640.0", '"-0.0"', "640.5", " 640", "1234567890", "x", "-", "\u0666"]
    month_lines = [f"v,1,News,red,Ann,{text},2" for text in month_texts]
    lines = (
        [",".join(map(format_csv_field, example)) for example in examples]
        + malformed_lines
        + month_lines
        + [",,,,,,"]
    )
    rng.shuffle(lines)
    file_names = ["training_set-00000.csv"] * 3 + [
        "test_set-00000.csv",
        "test_set-00001.csv",
        "testXset.csv",
    ]
    return [
        (2 * index, rng.choice(file_names), text) for index, text in enumerate(lines)
    ]


def _make_word_vectors() -> list[tuple]:
    vectors = dict(zip(WORDS, np.random.default_rng(1).normal(size=(len(WORDS), 50))))
    vectors["anti-red"] = -vectors["red"]
    return [(word, vector.tolist()) for word, vector in vectors.items()] + [
        ("", [1.0] * 50)
    ]


def _make_weights() -> list[tuple]:
    tensors = SHAPE.views(np.random.default_rng(2).normal(scale=0.15, size=SHAPE.size))
    # Give pairs of classes identical weights so that their logits always tie.
    tensors[-1][7:] = tensors[-1][:7]
    rows = (
        (name, *row)
        for name, tensor in zip(SHAPE.tensors, tensors)
        for row in enumerate(tensor.tolist())
    )
    return [(name, row_no, values[:-1], values[-1]) for name, row_no, values in rows][
        ::-1
    ]


def _films(rng: random.Random) -> list[tuple]:
    def random_genre_flags() -> list:
        return [
            _random_value(rng, [0.0, 0.0, 1.0], [1.0, 0.5, 2.0])
            for _ in range(rng.choice([2, 4, 4, 4]))
        ]

    def random_keywords() -> list:
        return [
            _random_value(rng, ["sea", "Sea", "sea ", "war", "dog"])
            for _ in range(rng.randrange(4))
        ]

    return [
        (
            500 - 7 * index,
            index,
            _random_value(rng, TITLES),
            _random_value(rng, [random_genre_flags()], [[]]),
            _random_value(rng, [random_keywords()], []),
        )
        for index in rng.sample(range(16), 16)
    ]


def _random_rating(rng: random.Random) -> float | None:
    return _random_value(
        rng,
        [1.0, 2.0, 2.5, 3.3, 10.0],
        [0.0, 0.0, 0.0, -0.0, -1.0, 10.5, float("nan"), float("inf")],
    )


def _random_rating_log(rng: random.Random) -> list[tuple]:
    def random_action(rating_id: int) -> tuple:
        viewer_id = _random_value(rng, list(range(30)), [0] * 20)
        film_id = _random_value(
            rng, list(range(500, 388, -7)), [1, 500, 500, 500, 500, 500]
        )
        rated_at, received_at = (
            START_TIME + timedelta(days=rng.randrange(days)) for days in (3, 20)
        )
        return rating_id, viewer_id, film_id, _random_rating(rng), rated_at, received_at

    rows = [random_action(rating_id) for rating_id in range(300)]
    rated_all = [
        (1000 + index, 40, 500 - 7 * index, 5.0, START_TIME, START_TIME)
        for index in range(16)
    ]
    rated_all_but_one = [
        (2000 + index, 41, 500 - 7 * index, 5.0, START_TIME, START_TIME)
        for index in range(15)
    ]
    return rows + rows[:30] + rated_all + rated_all_but_one


def _random_rating_matrix(rng: random.Random) -> list[tuple]:
    def random_row() -> list:
        return [
            _random_rating(rng) if rng.random() < 0.4 else 0.0
            for _ in range(rng.choice([16, 16, 9, 19]))
        ]

    return list(
        enumerate(
            [
                *(random_row() for _ in range(20)),
                None,
                [],
                [0.0] * 16,
                [5.0] * 16,
                [5.0] * 15,
            ]
        )
    )
