"""Fuzz the line parsers against pure-Python reference parsers using randomly corrupted synthetic lines."""

import math
import random
import re

import pytest

from quadrille.sources import formats
from tests.support import assert_same_rows

NOISE_TOKENS = [
    ",",
    ",",
    ":",
    "::",
    " ",
    "\t",
    "+",
    "-",
    ".",
    "e",
    "E9",
    "e999",
    "0" * 17,
    "x",
    " ",
    "",
]
CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(0x21)))


def generate_corrupted_lines(template):
    rng, lines = random.Random(template), {""}
    while len(lines) < 2_000:
        line = template
        for _ in range(rng.randrange(1, 5)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(NOISE_TOKENS)
                + line[pos + rng.choice([0, 0, 1, 3]) :]
            )
        lines.add(line)
    return sorted(lines)


def table(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def fields(line, separator):
    tokens = re.split(separator, line)
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def integer(field):
    digits = field[1:] if field[:1] in ("+", "-") else field
    return int(field) if digits.isdigit() and len(digits) <= 18 else None


def padded_integer(field):
    return integer(field.strip(" "))


def decimal(field):
    try:
        value = float(field)
    except ValueError:
        return None
    return value if math.isfinite(value) and field.strip(" ") == field.strip() else None


def pair_of_features(lines):
    parsed_df = formats.parse_features(lines, 2)
    return parsed_df.selectExpr(
        "line", "get(features, 0)", "get(features, 1)", "reason"
    )


@pytest.mark.parametrize(
    ("parse", "template", "separator", "counts", "readers"),
    [
        (pair_of_features, "1.5,-20", ",", [2], [decimal, decimal]),
        (formats.parse_labels, "10", ",", [1], [integer]),
        (
            formats.parse_ratings,
            "11::22::3.5::44",
            "::",
            [4],
            [integer, integer, decimal],
        ),
        (
            formats.parse_comma_ratings,
            "11,22,3",
            ",",
            range(3, 9),
            [*[padded_integer] * 2, decimal],
        ),
        (formats.parse_catalogue, "11::Title::saga", "::", range(2, 9), [integer, str]),
    ],
)
def test_typed_parsers_match_reference(
    spark, parse, template, separator, counts, readers
):
    lines = generate_corrupted_lines(template)
    expected_valid = []
    expected_rejected = []
    for line in lines:
        tokens = fields(line, separator)
        values = [reader(token) for reader, token in zip(readers, tokens, strict=False)]
        if not line or len(tokens) not in counts:
            expected_rejected.append((line, "field_count" if line else "blank"))
        elif None in values:
            expected_rejected.append((line, "bad_number"))
        else:
            expected_valid.append((line, *values))
    parsed_df = parse(table(spark, lines))
    assert len(expected_valid) > 20
    assert_same_rows(
        parsed_df.filter("reason IS NULL").select(
            parsed_df.columns[: 1 + len(readers)]
        ),
        expected_valid,
    )
    assert_same_rows(
        parsed_df.filter("reason IS NOT NULL").select("line", "reason"),
        expected_rejected,
    )


def test_adjacency_parser_matches_reference(spark):
    lines = generate_corrupted_lines("a: b,c")
    expected = [
        (
            line,
            tokens[0],
            [token.strip(CONTROL_AND_SPACE_CHARS) for token in tokens[1:]],
        )
        for line in lines
        if (tokens := fields(line, "[:,]"))
    ]
    parsed_df = formats.parse_adjacency(table(spark, lines))
    assert_same_rows(parsed_df.filter("reason IS NULL").drop("reason"), expected)
