"""Helpers for building test data. All people, movies and intentionally malformed lines are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.functions.movies import RATING_SCALE
from tallymill.sources.tables import SCHEMAS

NEW_YEAR_2021 = 1_609_459_200

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_MOVIE_IDS = [str(n) for n in range(1, 41)]


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write each named input table as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_table_file(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_table_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of an input table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    """Write text files with LF-terminated lines and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_files(directory: Path | str) -> list[list[str]]:
    """Return the lines of each non-hidden file in a directory, ordered by file name."""
    files = sorted(
        path
        for path in Path(directory).iterdir()
        if not path.name.startswith(("_", "."))
    )
    return [path.read_bytes().decode().split("\n")[:-1] for path in files]


def read_lines(directory: Path | str) -> list[str]:
    """Return the concatenated lines of all non-hidden files in a directory."""
    return [line for lines in read_files(directory) for line in lines]


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Convert files to line table rows. Line numbers preserve order but have gaps and start below zero."""
    return [
        (name, 3 * i - 5, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, in random order."""
    rng = random.Random(7)
    texts = _texts(rng)
    tables = {
        "text_lines": make_line_rows(
            {
                "a b+c%20.txt": texts[:60],
                "ü[1]{x}=y.txt": texts[60:80],
                "plain": texts[80:],
                "no words.txt": ["", " \t\f"],
            }
        ),
        "documents": [
            (
                7 * i - 90,
                text,
                rng.choice(["en", "en", "de", "", None]),
                rng.choice(["web", "news", None]),
            )
            for i, text in enumerate(
                [*texts, None, "two\nlines\r\nhere", *["the end"] * 520]
            )
        ],
        "count_lines": make_line_rows(_make_count_files(rng)),
        "employee_lines": make_line_rows(_make_employee_files(rng)),
        "department_lines": make_line_rows(
            {
                "departments-1.csv": [
                    "d1,Sales",
                    "d2,Old name",
                    "d3,Twice",
                    "d4,",
                    "d5,Nobody,annex",
                    "d6",
                    "",
                ],
                "departments-2.csv": [
                    "d2,Newer name",
                    "d2,Newest name",
                    "d3,Twice",
                    "d1",
                    ",No key",
                    'd7,"A, B"',
                ],
            }
        ),
        "movie_lines": make_line_rows(_make_movie_files()),
        "rating_lines": make_line_rows(_make_rating_files(rng)),
        "movies": _make_movies(rng),
        "ratings": _make_ratings(rng),
        "movie_links": _links(),
    }
    tables["movie_tags"] = _make_tags(rng, tables["ratings"])
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _texts(rng: random.Random) -> list[str]:
    vocabulary = ["the"] * 12 + [
        "The",
        "cat",
        "CAT",
        "dog,",
        "owl",
        "a_b",
        "café",
        "1e3",
        '"q"',
        "back\\",
        "🎬",
        "ｗ",
    ]
    vocabulary += [f"w{n}" for n in range(12)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(14))) for _ in range(100)]
    edge_cases = [
        "",
        "  lead\tand\ftrail ",
        "one\x0bword no\xa0break",
        "line\u2028separator\x85 end\u2028",
        "nul\x00 null",
        "x" * 9000,
    ]
    return texts + edge_cases + ["ПРИВЕТ мир 안녕"] * 6


def _make_count_files(rng: random.Random) -> dict[str, list[str]]:
    typical = [
        f"{rng.choice(['the', 'cat', 'CAT', 'gone', 'w1'])}\t{rng.randrange(1, 4)}"
        for _ in range(40)
    ]
    valid = [
        "\t5",
        '"q"\t+7',
        "pad\t  12 ",
        "minus\t-3",
        "zero\t-0",
        f"lead\t{'0' * 30}9",
        f"max\t{2**63 - 1}",
    ]
    valid += [f"min\t{-(2**63)}", f"big\t{2**62}", "two words\t1", "🎬\t1", "ｗ\t1"]
    malformed = [
        "",
        "no tab",
        "two\t1\t2",
        "end\t1\t",
        "point\t3.0",
        "none\t",
        f"over\t{2**63}",
        "wide\t３",
        "vt\t1\x0b",
        "sep\t1\u2028",
    ]
    return {
        "counts-1.tsv": typical[:20] + valid,
        "counts-2.tsv": typical[20:] + malformed,
    }


def _make_employee_files(rng: random.Random) -> dict[str, list[str]]:
    dates = [
        "2001-02-03",
        "2001-02-03",
        "1999-12-31",
        "2020-02-29",
        "2021-02-29",
        "0001-01-01",
        "0000-01-01",
    ]
    dates += ["1582-10-10", "2001-2-3", "2001-02-03 ", ""]

    def make_line() -> str:
        emp_no = rng.choice(["7", str(rng.randrange(70)), str(rng.randrange(70))])
        name = rng.choice(["Ada", "Bo", "", '"Cy"', "Di\tEl"])
        dept_no = rng.choice(
            ["d1"] * 6 + ["d2", "d3", "d4", "d7", "d9", "D1", " d1", "", "d2,extra"]
        )
        birth_date = rng.choice(dates)
        gender = rng.choice(["F", "M", "f", ""])
        hire_date = rng.choice(dates)
        return f"{emp_no},{birth_date},{name},Kim,{gender},{hire_date},{dept_no}"

    files = {f"employees-{n}.csv": [make_line() for _ in range(50)] for n in range(4)}
    files["employees-4.csv"] = [
        "",
        "8,short",
        "9,a,b,c,d,e",
        ",,,,,,",
        "07,,Zed,,M,,d1",
    ]
    return files


def _make_movie_files() -> dict[str, list[str]]:
    header = "movieId,title,genres"
    first = [
        header,
        *[f"{n},Delivered {n % 30},Saga" for n in range(20, 60)],
        "1,Changed,Saga",
        "",
    ]
    first += [
        '"60","Harbor, The ""Cut"" (2001)",',
        "61,,",
        "07,Tab\tin title,Saga",
        f'62,"{"x," * 9000}",Saga',
    ]
    second = [
        "1,First (1995),Saga|Farce",
        "2,,",
        header,
        '"movieId",title,genres',
        "movieId",
        "21,Again,Saga",
    ]
    second += [
        "21,And again,Saga",
        '63,"Open',
        '64,Bare"quote,Saga',
        '65,"A"x,Saga',
        "66,Short",
        "67,a,b,c",
    ]
    second += [",No id,Saga", '"",No id,Saga', '"""",back\\,"\\"']
    return {"movies-1.csv": first, "movies-2.csv": second}


def _make_rating_files(rng: random.Random) -> dict[str, list[str]]:
    def make_line(month: int) -> str:
        movie_id = rng.choice(
            ["21", str(rng.randrange(1, 70)), str(rng.randrange(1, 70))]
        )
        rated_at = NEW_YEAR_2021 + 86_400 * (
            30 * month - rng.choice([0, 0, 75, 76, 400])
        )
        return f"u{rng.randrange(12)},{movie_id},{rng.choice(['5', '5.0', '4', '0.5', '3.5'])},{rated_at}"

    files = {
        f"ratings-{month}.csv": [make_line(month) for _ in range(60)]
        for month in (1, 2, 4, 5)
    }
    files["ratings-0.csv"] = [
        "userId,movieId,rating,timestamp",
        "userId",
        "userId,21,4.0,5",
        "",
    ]
    files["ratings-3.csv"] = [
        "u1,21,NaN,1",
        "u1,21,5.5,1",
        "u1,21,0,1",
        "u1,21, 4,1",
        "u1,21,4.50,1",
        "u1,21",
    ]
    files["ratings-5.csv"] += [
        "u1,22,4",
        "u1,22,3,1,x",
        ",22,2,1",
        "u1,,2,1",
        "u1,22,1,1609459200000",
        "u1,22,1,-5",
    ]
    files["ratings-5.csv"] += [
        "u1,22,4,007",
        "u1,22,4.0,7",
        "u1,22,4,7\u2028",
        *files["ratings-1.csv"][:5],
    ]
    return files


def _make_movies(rng: random.Random) -> list[tuple]:
    titles = [
        "Same (1999)",
        "Two (1980) (2004)  ",
        "No year",
        "",
        None,
        "Break\r\nand\ttab (2011)",
        "Late (1999)\n",
    ]
    genres = [
        "Saga",
        "Saga|Farce",
        "Farce|Farce|",
        "saga",
        "(no genres listed)",
        "(no genres listed)|Sport",
        "",
        None,
    ]
    random_rows = [
        (movie_id, rng.choice(titles), rng.choice(genres))
        for movie_id in [*_MOVIE_IDS[2:], "unrated", ""]
    ]
    return [("1", "First (1995)", "Saga|Farce"), ("2", None, None), *random_rows]


def _make_ratings(rng: random.Random) -> list[tuple]:
    def make_rating(user_id: str, movie_id: str) -> tuple:
        base_time = NEW_YEAR_2021 + 86_400 * rng.choice([-366, -1, 0, 3, 400, 800])
        # Offset timestamps per movie so that only some movies' ratings fall in the models' holdout set.
        base_time += sum(movie_id.encode()) % 5
        return (
            user_id,
            movie_id,
            rng.choice(RATING_SCALE + (4.0, 5.0) * 12),
            base_time + 900 * rng.randrange(-4, 5),
        )

    rows = [
        make_rating(f"u{n}", movie_id)
        for n in range(45)
        for movie_id in rng.sample(_MOVIE_IDS[:14], 3 + n % 10)
    ]
    rows += [
        make_rating("busy", movie_id)
        for movie_id in _MOVIE_IDS + [f"x{n}" for n in range(200)]
    ]
    rows += [make_rating(f"fan{n}", "1") for n in range(200)]
    rows += [("u1", "1", 4.0, NEW_YEAR_2021)] * 250 + [
        make_rating("u1", "1") for _ in range(40)
    ]
    rows += [
        (None, "1", 4.0, 1),
        ("u1", None, 4.0, 1),
        ("u1", "2", None, 1),
        ("u1", "2", 4.0, None),
    ]
    rows += [
        ("u2", "2", value, 9_999_999_999)
        for value in (float("nan"), float("inf"), 0.0, 4.25, 5.5, -1.0)
    ]
    return rows + [
        ("", "", 0.5, 0),
        ("u3", "01", 5.0, 9_999_999_999),
        ("1", "1", 5.0, NEW_YEAR_2021 - 1),
    ]


def _make_tags(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    tags = [
        "epic",
        "Epic ",
        " very  LONG ",
        "very long",
        "fun fun",
        "a",
        "b",
        "c",
        "",
        "\t",
        None,
    ]
    time_offsets = [-3601, -3600, -1, 0, 3600]
    rows = [
        (
            user_id,
            movie_id,
            rng.choice(tags),
            rated_at and max(0, rated_at + rng.choice(time_offsets)),
        )
        for user_id, movie_id, _, rated_at in rng.sample(ratings, 120)
    ]
    unmatched = [
        (None, "1", "epic", 1),
        ("u1", None, "epic", 1),
        ("u1", "1", "epic", None),
        ("u1", "?", "a", 1),
    ]
    return rows + rows[:5] + unmatched


def _links() -> list[tuple]:
    chained_links = [
        (str(17 * n % 41), f"a{n // 2}", (n + 1) // 2) for n in range(1, 20)
    ]
    shared_id_links = [(f"x{n}", f"own{n}", 500) for n in range(14)]
    edge_cases = [
        ("s1", "", None),
        ("s2", "", None),
        ("s3", None, None),
        ("s4", "500", 501),
        ("s5", "own3", None),
    ]
    return chained_links + shared_id_links + edge_cases
