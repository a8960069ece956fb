"""Small input tables with skewed keys, ties and a range of data quality issues.

All data is synthetic, including the deliberately corrupted values and lines.
"""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from nextpick.sources.files import CATALOG_COLUMNS

# The last two sort differently by code point than by UTF-16 code unit.
GAMES = [f"Game {n:02d}" for n in range(36)] + [
    "game 00",
    "Game 00 ",
    "",
    "\uff5e",
    "\U0001f3b2",
]
HOT_USER = 2**63 - 1
HOT_TITLE = "Untitled"
HOT_VIEWER = 7
RATINGS_PER_VIEWER = {HOT_VIEWER: 60, 1: 0, 2: 1, 3: 2, 4: 9, 5: 25, None: 5}
INVALID_HOURS = [
    None,
    "",
    " ",
    "n/a",
    "4,5",
    "3 h",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "2\t",
]
EDGE_CASE_NUMBERS = [" 4.5 ", "1.2E1", "+3", ".5", "7.", "-0.31", "-0.0", "0"]
WORDS = [f"word{n}" for n in range(60)]
STOP_WORDS = ["the", "of", "isn't"]

_FACTORS_TYPE = pa.list_(pa.float32())


def build_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    log = _make_play_log(rng)
    catalog = _make_movie_catalog(rng)
    titles = [row["title"] for row in catalog]
    string_type = pa.string()
    return {
        "play_log": _make_table(
            log,
            user_id=pa.int64(),
            game=string_type,
            behavior=string_type,
            hours=string_type,
            zeros=string_type,
        ),
        "play_feed": _make_table(
            _make_play_feed(rng, log),
            event_id=pa.int64(),
            user_id=pa.int64(),
            game=string_type,
            behavior=string_type,
            hours=string_type,
            reported_at=pa.timestamp("us", "UTC"),
        ),
        "movie_catalog": pa.Table.from_pylist(catalog),
        "personal_ratings": _make_table(
            _make_ratings(rng, titles, 50), title=string_type, rating=pa.float32()
        ),
        "viewer_ratings": _make_table(
            [
                (viewer, *rating)
                for viewer, count in RATINGS_PER_VIEWER.items()
                for rating in _make_ratings(rng, titles, count)
            ],
            viewer_id=pa.int64(),
            title=string_type,
            rating=pa.float32(),
        ),
        "inbox_lines": _make_table(
            _make_inbox_lines(),
            line_id=pa.int64(),
            file_name=string_type,
            kind=string_type,
            line_no=pa.int32(),
            line_text=string_type,
        ),
        "user_factors": _make_table(
            _make_user_factors(rng), user_id=pa.int64(), factors=_FACTORS_TYPE
        ),
        "game_factors": _make_table(
            _make_vectors(rng, GAMES[::-1][2:], 8),
            game=string_type,
            factors=_FACTORS_TYPE,
        ),
        "word_vectors": _make_table(
            _make_vectors(rng, [*WORDS[:50], "", "the", "été"], 5),
            word=string_type,
            embedding=_FACTORS_TYPE,
        ),
        "stop_words": pa.table({"word": STOP_WORDS}),
        "lookup_targets": _make_table(
            _make_targets(),
            target_id=pa.int64(),
            user_id=pa.int64(),
            game=string_type,
            title=string_type,
        ),
    }


def _make_table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _random_hours(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(INVALID_HOURS + EDGE_CASE_NUMBERS)
    return f"{rng.lognormvariate(1.5, 0.9):.1f}"


def _make_play_log(rng: random.Random) -> list[tuple]:
    rows = []
    for user in [*range(150), -(2**63)]:
        owned_games = {GAMES[0], *rng.sample(GAMES, rng.choice([0, 1, 3, 8, 14, 25]))}
        for game in sorted(owned_games):
            rows.append((user, game, "purchase", "1.0"))
            n_plays = rng.choice([0, 1, 1, 1, 2])
            rows += [(user, game, "play", _random_hours(rng)) for _ in range(n_plays)]
    for _ in range(len(rows) // 2):
        rows.append((HOT_USER, rng.choice(GAMES[:12]), "play", _random_hours(rng)))
    rows += [(HOT_USER, f"Niche {n}", "play", "2.5") for n in range(8)]
    rows += [(3, f"Rare {n}", "play", "40") for n in range(8)]
    rows += [(4, GAMES[1], "play", "3.0")] * 40
    rows += [(200, game, "play", "0") for game in GAMES[:3]]
    rows += [
        (201, GAMES[n // 2], "play", hours)
        for n, hours in enumerate(["-9", "-1", "2", "-2"])
    ]
    rows += [(202, GAMES[0], "play", "4"), (202, GAMES[1], "play", "-4")]
    rows += [(203, game, "play", hours) for game, hours in zip(GAMES, "8888885555551")]
    rows += [(204, GAMES[2], "play", "n/a"), (205, "Only bought", "purchase", "1.0")]
    rows += [
        (5, GAMES[3], behavior, "90") for behavior in (None, "Play", " play", "refund")
    ]
    rows += [
        (None, GAMES[0], "play", "5"),
        (6, None, "play", "500"),
        (None, None, None, None),
    ] * 2
    rng.shuffle(rows)
    return [(*row, rng.choice(["0", "0", None])) for row in rows]


def _make_play_feed(rng: random.Random, log: list[tuple]) -> list[tuple]:
    changes = [(*rng.choice(log)[:3], _random_hours(rng)) for _ in range(60)]
    changes += [
        (rng.choice([*range(0, 60, 2), 300, 301]), game, behavior, _random_hours(rng))
        for game in rng.choices([*GAMES, "New A", "New B", None], k=150)
        for behavior in ("purchase", "play")
    ]
    changes += [(*change[:3], _random_hours(rng)) for change in changes[::3]]
    start = datetime(2024, 3, 1, tzinfo=UTC)
    timestamps = [None, datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)]
    timestamps += [
        start + timedelta(hours=12 * n, microseconds=-(n % 3)) for n in range(8)
    ]
    events = [(*change, rng.choice(timestamps)) for change in changes]
    # Set all of user 3's hours to zero, which removes every pair unique to that user.
    events += [(*row[:3], "0", start + timedelta(days=9)) for row in log if row[0] == 3]
    events = [(3 * n, *event) for n, event in enumerate(events)]
    events += rng.sample(events, 30) + [events[60], events[61]] * 60
    rng.shuffle(events)
    return events


def _make_movie_catalog(rng: random.Random) -> list[dict]:
    edge_cases = [
        "",
        "  ",
        "The OF",
        " word9\tWORD10  word11, \n",
        "word9\xa0word9",
        "ÉTÉ \x0b\f",
        "zzz",
    ]
    typical_cases = [
        " ".join(rng.choices(WORDS + STOP_WORDS, k=rng.randint(1, 30)))
        for _ in range(70)
    ]
    descriptions = [
        *typical_cases,
        *edge_cases,
        " ".join(WORDS * 40),
        *["word20 word21 pending"] * 45,
    ]
    rows = [
        dict.fromkeys(CATALOG_COLUMNS, "x")
        | {
            "row_index": str(n),
            "title": HOT_TITLE if n % 5 == 4 else f"Movie {n}",
            "description": description,
            "genre": rng.choice(["Drama", "Comedy", ""]),
            "cast_1": f"Actor {rng.randint(0, 12)}",
        }
        for n, description in enumerate(descriptions)
    ]
    rows[1]["title"] = 'It\'s "Quoted"'
    rows += [
        rows[0],
        rows[0],
        rows[2] | {"row_index": "copy"},
        rows[3] | {"studio": "other"},
    ]
    rows += [rows[5] | {"cast_2": "xx", "cast_3": ""}]
    rows += [rows[6] | {"title": "Lost", "writer_4": None}]
    rows += [rows[7] | {name: None} for name in CATALOG_COLUMNS] + [
        dict.fromkeys(rows[0])
    ] * 2
    return rows


def _make_ratings(
    rng: random.Random, titles: list[str | None], count: int
) -> list[tuple]:
    rows = [
        (title, rng.randint(1, 10) / 2) for title in rng.choices(titles[8:100], k=count)
    ]
    invalid_ratings = [("Movie 0", None), ("Movie 2", math.nan), ("Movie 3", math.inf)]
    return [*rows, *invalid_ratings, (None, 3.0), ("movie 5", 1.0), ("Lost", 2.0)]


def _make_vectors(rng: random.Random, keys: list, dim: int) -> list[tuple]:
    ones = [1.0] * (dim - 1)
    invalid_vectors = [
        [],
        ones,
        [*ones, 1.0, 1.0],
        [*ones, None],
        [*ones, math.nan],
        [*ones, -math.inf],
    ]
    tied_vectors = [[0.0] * dim, [0.5] * dim, [0.5] * dim, [2.0] * dim]
    random_vectors = [[rng.gauss(0, 1) for _ in range(dim)] for _ in keys]
    return list(zip(keys, invalid_vectors + tied_vectors + random_vectors))


def _make_user_factors(rng: random.Random) -> list[tuple]:
    rows = _make_vectors(rng, [*range(20, 130), 201, 203, 300, HOT_USER], 8)
    for _, factors in rows[10:]:
        factors[0] = rng.choice([-1.0, -0.0, 0.0, 0.5])
        factors[1] = rng.choice([-1.0, 3.0])
    return rows


def _make_targets() -> list[tuple]:
    users = [HOT_USER, *range(12), 3, 200, 201, 204, 999]
    games = [GAMES[0], GAMES[0], GAMES[5], GAMES[-1], "Niche 1", "No such game"]
    titles = [
        "Movie 0",
        "Movie 0",
        'It\'s "Quoted"',
        "Movie 3",
        "Movie 71",
        HOT_TITLE,
        "Lost",
    ]
    rows = [(user, None, None) for user in users] + [
        (None, game, None) for game in games
    ]
    rows += [(None, None, title) for title in [*titles, "Movie 100", None]]
    return [(n, *row) for n, row in enumerate(rows)]


def _make_inbox_lines() -> list[tuple]:
    movie_fields = [f"f{n}" for n in range(22)]
    quoted_tab = '"a\t\\"b\\""'
    files = {
        "a.log": [
            "user_id,game,behavior,hours,zeros",
            *["1,A,play,2.5,0"] * 2,
            "",
            " \t",
        ],
        "b.log": [
            ' 007 ,"A, \\"B\\" \\ C", play , 1e2 ,',
            '"8",A "B",play,"4,5",0',
            '-9223372036854775808,"",,"",0',
            "9223372036854775808,A,play,1,0",
            "1.5,A,play,NaN,0",
            " ,A,play,1,0",
            "1,A,play,1",
            "1,A,play,1,0,extra",
            ",,,,",
            '1, "A,B",play,1',
            "#5",
        ],
        "c.catalog": [
            "\t".join(movie_fields),
            "\t".join([quoted_tab, "", " ", 'say "hi"', *movie_fields[4:]]),
            "\t".join(['"' + "long, " * 5000 + '"', *movie_fields[1:]]),
            "\t" * 21,
            "\t".join(movie_fields[:5]),
            "\t".join([*movie_fields, "extra"]),
        ],
        "d.ratings": [
            "title,rating",
            '"A, B",4.5',
            " a , 1e30 ",
            "A,",
            ",3",
            "A",
            "A,4/5",
            "A,1,2",
        ],
    }
    lines = [
        (file_name, file_name.split(".")[1], line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
