"""Small, skewed tables of edge-case rows. In each, one hot key accounts for at least a third of the rows.

All data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quadrille.sources.tables import SCHEMAS
from tests.support import make_timestamp

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}
# The last two words sort in opposite orders by code point and by UTF-16 code unit.
_WORDS = [
    "the",
    "the",
    "The",
    "a;",
    "caf\u00e9",
    "cafe\u0301",
    "x\u00a0y",
    "\uff5e",
    "\U0001f600",
]
_NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def write(folder: Path, *, empty: bool = False) -> str:
    """Write each table to Parquet in random row order and return the output directory."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    texts = _generate_texts(rng)
    tables = {
        "corpus_lines": [
            (
                3 * n,
                rng.choice(["big", "big", "a b", "c"]),
                text,
                _maybe_null(rng, make_timestamp(hours=n)),
            )
            for n, text in enumerate(texts)
        ]
        + [(-1, "no words", "...", None)],
        "documents": [(n, "\r\n".join(filter(None, texts[n::9]))) for n in range(9)]
        + [(9, None)],
        "link_lines": list(enumerate(_generate_link_lines(rng))),
        "page_links": _generate_page_links(rng),
        "metric_lines": [
            (5 * n - 40, *line) for n, line in enumerate(_generate_metric_lines(rng))
        ],
        "server_readings": readings,
        "reading_labels": _generate_labels(rng, readings),
        "embeddings": list(enumerate(_generate_embeddings(rng))),
        "rating_lines": [
            (n, *line) for n, line in enumerate(_generate_rating_lines(rng))
        ],
        "movie_lines": list(enumerate(_generate_movie_lines())),
        "ratings": _generate_ratings(rng),
        "personal_ratings": [
            (0, item, 5.0, make_timestamp(days=29)) for item in (1, 2, 2, 999)
        ],
        "movies": [(n, *movie) for n, movie in enumerate(_generate_movies(rng))],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(folder / f"{name}.parquet", name, [] if empty else rows)
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _generate_texts(rng: random.Random) -> list[str | None]:
    separators = [" ", " ", ", ", "\t", "!", ":.", "  "]
    texts = [
        "".join(
            rng.choice(_WORDS) + rng.choice(separators) for _ in range(rng.randrange(9))
        )
        for _ in range(40)
    ]
    rare_words = " ".join(f"w{n}" for n in range(30))
    return [
        *texts,
        rare_words,
        rare_words,
        None,
        "",
        "...",
        " a",
        "(x,1)",
        "\ufeffmark",
        "u\u2028v",
        "alone",
    ]


def _generate_link_lines(rng: random.Random) -> list[str | None]:
    pages = [f"p{n}" for n in range(25)]
    valid_lines = [
        f"{page}: {', '.join(rng.choices([*pages, 'hub', 'hub'], k=3))}"
        for page in pages
    ]
    hub_lines = ["hub: " + ",".join(pages)] * 2
    edge_cases = [
        None,
        "",
        "",
        ":,",
        ": p1",
        "p1: ",
        "p2:",
        " p3: p4",
        "p4,,p5,",
        "p5:\tp5\x01, P5",
    ]
    return [
        *valid_lines,
        *hub_lines,
        *edge_cases,
        "p6: http://x.example/a",
        " ",
        "p7: \u00a0p8",
    ]


def _generate_page_links(rng: random.Random) -> list[tuple]:
    hub = "https://hub.example/"
    pages = [f"https://s{n % 4}.example/{n if n > 3 else ''}" for n in range(24)]
    chain = [f"https://chain.example/{n:02d}" for n in range(22)]
    edge_case_urls = [
        "",
        "HTTPS://S1.Example/5",
        "s2.example/x",
        "x:///y://z",
        "https://\u00c9.example",
    ]
    links = [
        (src, dst)
        for src in pages
        for dst in rng.choices([*pages, *edge_case_urls, hub, hub], k=3)
    ]
    links += [(hub, page) for page in pages * 2] + [(page, hub) for page in pages]
    links += list(zip(chain, chain[1:], strict=False))
    links += [
        ("\uff5e", "\U0001f600"),
        ("\U0001f600", "\uff5e"),
        ("a://only/", "a://only/"),
    ]
    initial_crawl = [(src, dst, make_timestamp(days=5)) for src, dst in links]
    recrawls = [
        (src, rng.choice([*pages, None]), make_timestamp(days=23))
        for src in pages[:9] * 2
    ]
    empty_recrawls = [(pages[12], None, make_timestamp(days=25))]
    return [
        *initial_crawl,
        *recrawls,
        *empty_recrawls,
        (None, hub, make_timestamp()),
        (pages[13], hub, None),
    ]


def _generate_metric_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for dataset, n_features in (("bivariate", 2), ("multivariate", 11), ("other", 1)):
        suffix = ",1" * (n_features - 1)
        edge_cases = [
            None,
            "",
            ",,",
            f"1{suffix},1",
            f"NaN{suffix}",
            f"1e999{suffix}",
            f"0x1{suffix}",
            f"1d{suffix}",
        ]
        edge_cases += [
            f" +.5e0 {suffix},,",
            f"\t1{suffix}",
            f"1.{suffix}",
            f"\u0661{suffix}",
        ]
        for split in ("train", "validation"):
            stddevs = [6 if n % 9 == 0 else 1 for n in range(70)]
            lines = [
                ",".join(f"{rng.gauss(1, stddev):.3f}" for _ in range(n_features))
                for stddev in stddevs
            ]
            lines[20 : 20 + len(edge_cases)] = edge_cases
            rows += [(dataset, split, line) for line in lines]
        labels = ["1" if n % 9 == 0 else "0" for n in range(66)]
        labels[1:9] = [None, "", "2", "-1", "1.0", " 1", "+00,", ","]
        rows += [(dataset, "labels", line) for line in labels]
    return rows


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for n in range(420):
        host = _maybe_null(
            rng, rng.choice(["busy", "busy", "stuck", "calm", f"rare{n % 40}"])
        )
        stddev = 9 if n % 23 < 2 else 1
        features = [rng.gauss(1000 + 3 * i, stddev) for i in range(11)]
        latency = rng.gauss(1e4, stddev)
        throughput = rng.gauss(50, stddev)
        if host == "stuck":
            latency, features[4] = 10000.1, 1012.1
        if n % 31 == 0:
            latency = rng.choice(_NULL_AND_NON_FINITE_VALUES)
        if n % 37 == 0:
            invalid_vectors = [
                [value, *features[1:]] for value in _NULL_AND_NON_FINITE_VALUES
            ]
            features = rng.choice(
                [None, [], features[1:], [*features, 0.0], *invalid_vectors]
            )
        received_at = make_timestamp(hours=3 * (n // 3))
        delay = rng.choice([0, 0, 0, 60, 3600, 3600.000001, 200_000, -900_000])
        event_time = _maybe_null(rng, received_at - timedelta(seconds=delay))
        split = "train" if n < 220 else "validation" if n < 340 else "live"
        rows.append(
            (
                n - 260,
                host,
                event_time,
                received_at,
                split,
                latency,
                throughput,
                features,
            )
        )
    return rows + [(row[0] + 1000, *row[1:]) for row in rows[::10]]


def _generate_labels(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = [(5000, 1, make_timestamp())]
    for reading_id, _, _, received_at, split, *_ in readings:
        if split == "validation" and rng.random() < 0.9:
            true_label = int((reading_id + 260) % 1000 % 23 < 2)
            label = rng.choice([true_label] * 12 + [1 - true_label, None, 2, -1])
            label_delay = timedelta(
                seconds=rng.choice([0, 600, 600, 172_800, 172_800.000001, -1])
            )
            rows.append(
                (reading_id, label, _maybe_null(rng, received_at + label_delay))
            )
    return rows


def _generate_embeddings(rng: random.Random) -> list:
    vectors = [[rng.gauss(0, 1) for _ in range(63)] + [0.25] for _ in range(90)]
    return [*vectors, vectors[0], None, [], [math.nan] * 64, [None] * 64, [1.0] * 65]


def _compute_rating(user: int, item: int) -> float:
    return float(2 + (user % 2) * (item % 2) * 2 + (item % 3 > 0))


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    pairs = [(rng.randrange(1, 20), rng.randrange(1, 16)) for _ in range(150)]
    bulk = [
        f"{user}::{item}::{_compute_rating(user, item):.0f}::{10**9 + user}"
        for user, item in pairs
    ]
    bulk += [
        None,
        "",
        "::",
        "1::2::3",
        "1::2::3::",
        "1::2::3:::",
        "1::2::3::4::::",
        "1::2::3::4::5",
    ]
    bulk += [
        "+01::-2:: 3.5e0 ::x",
        " 1::2::3::4",
        "1::2::NaN::4",
        f"{'9' * 19}::2::3::4",
    ]
    bulk += [f"{'9' * 18}::2::0::12345678901", "1:::2::3::4", "1,2,3,4"]
    comma = [
        None,
        "",
        ",",
        "1,2",
        "1,2,",
        "1,2, ",
        " 1 , -02 , 3. ,x,y",
        "1,2,3",
        "1,2,3",
        "1.0,2,3",
    ]
    personal = ["0::1::5::1", "0::3::5::1", "0::3::5::1", "0::77::1::1", "oops"]
    feeds = {"bulk": bulk, "comma": comma, "personal": personal, "other": ["?"]}
    return [(feed, line) for feed, lines in feeds.items() for line in lines]


def _generate_movie_lines() -> list[str | None]:
    valid_lines = [f"{item}::Film {item} (2001)::saga" for item in range(1, 15)]
    edge_cases = [
        None,
        "",
        "::",
        "1",
        "1::",
        "x::Bad",
        " 2::Bad",
        '+03:: A: b, "c ::x',
        "4::::saga",
    ]
    return [*valid_lines, *edge_cases, "5::Cut::here::too", "6:::"]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    users = [*range(1, 30), -3, 5 + 2**32, 2**62]
    rows = []
    for n in range(520):
        user = 7 if n % 3 == 0 else rng.choice(users)
        item = 1 if n % 3 == 1 else rng.choice([*range(1, 5 + n // 20), -4, 2 + 2**32])
        received_at = make_timestamp(days=-140 + n // 3)
        delay = timedelta(seconds=rng.choice([0, 0, 5, 86_400, 86_400.000001, 2e6, -9]))
        rating = rng.choice(
            [_compute_rating(user, item)] * 30
            + [0.0, -0.0, 3.5, *_NULL_AND_NON_FINITE_VALUES]
        )
        values = (
            _maybe_null(rng, value)
            for value in (user, item, rating, received_at - delay)
        )
        rows.append((*values, received_at))
    redelivered = [(*row[:4], row[4] + timedelta(days=60)) for row in rows[:300:12]]
    return (
        rows
        + redelivered
        + [(7, 3, 5.0, make_timestamp(days=2), make_timestamp(days=2))] * 40
    )


def _generate_movies(rng: random.Random) -> list[tuple]:
    genres = ["saga", "saga|caper", "Saga||saga|saga", " caper", "", None]
    base_rows = [
        (item, f"Film {item}", rng.choice(genres)) for item in [*range(1, 26), -4, 500]
    ]
    return [
        *base_rows,
        (2, None, "saga"),
        (3, "", None),
        (None, "Lost", "saga"),
        (4, "Film 5", "x"),
    ]
