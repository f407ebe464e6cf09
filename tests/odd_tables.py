"""Small source tables covering edge cases. All names, titles, answers and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
BIG_ID = 900_000_000_000_000_001
UNKNOWN_MOVIE_ID = 9_999
NEW_YEAR_2024 = 1_704_067_200

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_GENRES = ["Drama", "Comedy", "Sci-Fi", "Action", "Horror"]
_WORDS = "dark funny slow space robot heist twist noir epic cult quirky gritty the and".split()
_EDGE_CASE_MOVIES = [
    (41, None, "Drama"),
    (42, "", None),
    (43, 'Say "Hi", A\\B (2001) \t', "(no genres listed)"),
    (44, " Line\nBreak\r\nCafé (1999) ", " Mélodrame |Sci-ﬁ||DRAMA|drama"),
    (45, "Series (2007-)", "時代劇|made_for_tv|3D"),
    (46, "Twice (1985) (2011)", ""),
    (47, "Велмора (1997) again", "|"),
    (48, "Twin (2005)", "Comedy"),
    (49, "Twin (2005)", "Comedy"),
    (BIG_ID, "Ends in a backslash (2020)\\", "Action"),
]
_UNTAGGED_MOVIE_IDS = {42, 43, 46, 48, 49}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each source table as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema_ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in map(str.split, schema_ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows for every source table, keyed by table name."""
    rng = random.Random(7)
    movies = [
        (n, f"Harbor {n} ({1982 + n})", "|".join(rng.sample(_GENRES, 3)))
        for n in range(1, 41)
    ] + _EDGE_CASE_MOVIES
    movie_ids = [movie[0] for movie in movies]
    tags = [
        (rng.randrange(9), n, " ".join(rng.sample(_WORDS, 2)), 1)
        for n in movie_ids * 3
        if n not in _UNTAGGED_MOVIE_IDS
    ]
    tags += [
        (None, 1, tag, None)
        for tag in (None, "", "NA", "Café!", "a\nb DARK", "ドラ", "dark", "dark")
    ]
    tags += [(1, UNKNOWN_MOVIE_ID, "dark", 1), (1, 60, "heist heist", 1)]
    dates = [
        "2001-02-03",
        "1989-12-31",
        "1999",
        "TBA",
        "0000-00-00",
        "2003-02-30",
        None,
        "",
        "2004-2-3",
        "99",
    ]
    overviews = [None, "", " \t\n", " padded\n", "🎬" * 601, "x" * 500]
    return {
        "movies": [*movies, (50, "Never rated (2015)", "Drama")],
        "ratings": _make_ratings(rng, movie_ids),
        "movie_tags": tags,
        "movie_links": [
            (n, None if n == 9 else 100 + min(n, 45))
            for n in [*movie_ids[1:], UNKNOWN_MOVIE_ID, 60]
        ],
        "movie_details": [
            (
                100 + n,
                [None, "", " ", f"Outside {n}"][n % 4],
                overviews[n % 6],
                dates[n] if n < len(dates) else "2010-10-10",
                [None, "", f"/{n}.jpg"][n % 3],
                [None, 5, 7][n % 3],
                [NAN, None, 1.5, 2.5][n % 4],
            )
            for n in range(46)
            if n != 20
        ],
        "saved_ratings": _make_saved_ratings(rng, movie_ids),
        "profile_files": _make_profile_files(),
        "session_answers": _make_answers(rng, movie_ids),
        "csv_records": _make_csv_records(),
        "model_weights": [
            *(
                (f"genre:{word}", rng.choice([-0.2, -0.1, 0.0, 0.1, 0.3]))
                for word in [*_WORDS[2:], "drama", "gone"]
            ),
            ("num:global_mean_rating", 0.7),
            ("num:log1p_rating_count", 0.05),
            ("user_mean_rating", 0.9),
            ("user_movie_sim", 0.15),
            ("intercept", -2.6),
        ],
        "stop_words": [("the",), ("and",)],
        "title_searches": list(
            enumerate(
                [
                    "harbor",
                    "harbor",
                    "CAFÉ",
                    "cafe",
                    "ВЕЛМОРА",
                    r"\(199[0-9]\)$",
                    "^tw",
                    "",
                    None,
                    "(19",
                    "a|zz",
                ]
            )
        ),
    }


def _make_ratings(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    def generate_timestamp() -> int:
        return NEW_YEAR_2024 + rng.randrange(-60_000_000, 25_000_000)

    rows = []
    for user_id in range(1, 141):
        for movie_id in movie_ids:
            if movie_id not in (48, 49) and rng.random() < (
                0.85 if movie_id % 2 else 0.4
            ):
                rows.append(
                    (
                        user_id,
                        movie_id,
                        min(
                            5.0,
                            rng.randrange(1, 8) / 2
                            + (user_id + movie_id) % 3
                            + user_id % 2,
                        ),
                        generate_timestamp(),
                    )
                )
        rows += [
            (user_id, tied_movie_id, 1.0 + user_id % 5, NEW_YEAR_2024 - 5)
            for tied_movie_id in (48, 49)
            if user_id % 2
        ]
    rows += [
        (1, 3, rating, NEW_YEAR_2024)
        for rating in (None, NAN, INF, -INF, -1.0, 7.0, 2.0, 2.0)
    ]
    rows += [
        (user_id, UNKNOWN_MOVIE_ID, 4.0, generate_timestamp())
        for user_id in range(1, 9)
    ]
    # Users with constant ratings, only null ratings, too few rows, only recent rows, and a favourite without text features.
    rows += [(200, movie_id, 3.3, generate_timestamp()) for movie_id in movie_ids[:12]]
    rows += [(201, movie_id, None, generate_timestamp()) for movie_id in movie_ids[:6]]
    rows += [(202, movie_id, 4.0, -86_401) for movie_id in movie_ids[:4]]
    rows += [
        (203, movie_id, 1.0 + movie_id % 5, NEW_YEAR_2024 + movie_id)
        for movie_id in movie_ids[:9]
    ]
    rows += [
        (204, movie_id, 5.0 if movie_id == 43 else 2.0, 1)
        for movie_id in (1, 2, 3, 4, 43)
    ]
    rows += [(BIG_ID, 5, 4.5, NEW_YEAR_2024 - 1)] * 90 + [
        (BIG_ID, 7, 1.0, NEW_YEAR_2024)
    ]
    # A chain of users and movies with five rows each, so k-core filtering cascades from one end.
    for offset in range(6):
        rows += [(300 + offset, 700 + offset, 3.0, 1)] * 4 + [
            (300 + offset, 701 + offset, 3.0, 1)
        ]
    rng.shuffle(rows)
    return rows


def _make_saved_ratings(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    profiles = [
        "default",
        "Ann",
        "ann",
        "Ann at home",
        "ドラ+100%.v2",
        *(f"viewer{n}" for n in range(12)),
    ]
    rows = [
        (profile, n, rng.randrange(10, 51) / 10)
        for profile in profiles
        for n in rng.sample(movie_ids, rng.randrange(1, 26))
    ]
    rows += [("stranger", UNKNOWN_MOVIE_ID + n, 4.0) for n in range(11)]
    rows += [("zero", n, 0.0) for n in movie_ids[:10]] + [
        ("steady", n, 3.3) for n in movie_ids[:11]
    ]
    rows += [
        ("textless", 43, 5.0),
        ("textless", 1, 1.0),
        ("textless", UNKNOWN_MOVIE_ID, 7.0),
    ]
    rows += [("seen all", n, 1.0 + n % 5) for n in movie_ids] + [
        ("seen most", n, 1.0 + n % 4) for n in movie_ids if n != 11
    ]
    return rows


def _make_answers(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    valid_ratings = ["4", "2", "5", "4,5", " 3 ", "+4", "04", "4.", "4E0", "1", ".4e1"]
    invalid_ratings = [
        "",
        None,
        "\t",
        "0.5",
        "5.01",
        "nan",
        "inf",
        "4f",
        "3d",
        "quit",
        "4 5",
        "٤",
        "0x4",
    ]
    profiles = [
        None,
        " ",
        "\tAnn ",
        "ann",
        "new one",
        "stranger ",
        *(f"viewer{n}" for n in range(10)),
    ]
    answers = [
        (
            profile,
            phase,
            rng.choice([*movie_ids, UNKNOWN_MOVIE_ID]),
            rng.choice(valid_ratings * 4 + invalid_ratings),
        )
        for profile in profiles
        for phase in ("onboard", "refine")
        for _ in range(0 if profile == "stranger " else rng.randrange(3, 45))
    ]
    answers += [
        ("viewer1", "onboard", 1, " Q "),
        ("viewer2", "onboard", 2, "q"),
        ("viewer3", "refine", 3, "q"),
    ]
    answers += [
        ("seen most", "refine", 11, "5"),
        ("seen all", "other", 1, "3"),
        ("stranger", "onboard", 1, ""),
    ]
    rng.shuffle(answers)
    answers = [
        ("quitter", "onboard", 1, "q"),
        *answers,
        *(("quitter", "onboard", n, "4") for n in movie_ids[:12]),
    ]
    rows = [(10 * i, *answer) for i, answer in enumerate(answers)]
    # Simulate duplicate and out-of-order delivery: some answers repeat, and the first one arrives last.
    return [*reversed(rows[1:]), *rows[5:30], rows[0]]


def _make_profile_files() -> list[tuple]:
    contents_by_filename = {
        "Ann.json": json.dumps({"1": 4.5, str(BIG_ID): 2, "3": -1e1}, indent=2),
        "ann.json": '{"1": 4, "01": "2.5", "2": 3, "2": 1}\n',
        "zero.json": " {} ",
        "ドラ+100%.v2.json": '{"\\u0037":5}',
        "keen.json": json.dumps(
            {movie_id: 1 + movie_id % 5 for movie_id in range(1, 13)}
        ),
        "default.json": json.dumps(
            {movie_id: 1 + movie_id % 4 for movie_id in range(5, 45, 3)}
        ),
        "a.b.json": '{"1": 1}',
        "a.json": '{"1": 1}',
        "steady.JSON": '{"1": 1}',
        "steady.json.bak": '{"1": 1}',
    }
    invalid_contents = [
        "",
        '{"1": 4',
        "[]",
        '{"a": 1}',
        '{"1": null}',
        '{"1": [4]}',
        '{"1": "NaN"}',
        '{"1": 1e999}',
    ]
    invalid_contents += [
        '{"1": 4} x',
        '{"1": 4,}',
        '{"-1": 4}',
        '{"1": " 4"}',
        '{"1234567890123456789": 4}',
        '{"1": true}',
    ]
    return [
        *contents_by_filename.items(),
        *((f"viewer{n}.json", content) for n, content in enumerate(invalid_contents)),
    ]


def _make_csv_records() -> list[tuple]:
    batches = [
        {
            "movies.csv": [
                "movieId,title,genres",
                '60,"New, ""Shiny""\nOne (1950)",Drama',
                '61,Say "Hi" \\ (2024) ,Sci-Fi',
                '2,"",',
                "48,Twin (2005),Comedy",
                '62,"open,Drama',
                "x,Bad,Drama",
                "63,Few",
                "64,Many,Drama,",
                " 65,Padded,Drama",
                "",
            ],
            "links.csv": [
                "movieId,imdbId,tmdbId",
                "61,tt1,500",
                '"3","",""',
                "4,,77",
                "5,0,x",
                "70,0,1",
                "1,0,9",
            ],
            "ratings.csv": [
                "userId,movieId,rating,timestamp",
                "1,3,5,1",
                f"1,3,7.5,{2 * NEW_YEAR_2024}",
                '"500","60","3.5","9"',
                '"500","60","3.5","9"',
                "501,1,,9",
                "501,1,NaN,9",
                '501,1,"3,5",9',
                "501,1,4.,9",
                "501,1,4,2024-01-01",
                "1234567890123456789,1,4,9",
                "-5,1,-1.25,-9",
                "200,1,5,0",
            ],
            "notes.txt": ["1,2,3"],
        },
        {
            "movies.csv": ["movieId,title,genres", "60,Renamed (1951),Comedy|Western"],
            "tags.csv": [
                "userId,movieId,tag,timestamp",
                *(f"1,{n},fresh,5" for n in (1, 2, 3, 60, 61)),
                'x,60," Dark\r\nspace ",',
                ",1,NA,y",
                "1,1,,1",
                "1,,dark,1",
            ],
        },
    ]
    records = [
        (batch_id, filename, text)
        for batch_id, files in enumerate(batches)
        for filename in files
        for text in files[filename]
    ]
    return [(i, *record) for i, record in enumerate(records)]
