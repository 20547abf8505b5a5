"""Classify strings as random or ordinary identifiers using two character-level Markov chains.

Spark counts the transitions in labeled samples. The two chains are then reduced to a small lookup
table of log-likelihood ratios, so strings can be scored with a native column expression.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

from quadrille import filesystem

# Characters used in keys, tokens and identifiers, grouped by class.
SYMBOLS = "+/_-"
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    SYMBOLS,
)
CHARACTERS = f"A-Za-z0-9{SYMBOLS}"

# Words that commonly appear in identifiers, regardless of the corpus language.
COMMON_WORDS = (
    "account add address application array async attribute base buffer build cache callback check "
    "class client column config connection content context controller count create current data "
    "default delete directory element error event exception factory field file filter find format "
    "function get group handler header helper image index input instance item json key length line "
    "list load local lock manager map max message method model module name network next node number "
    "object offset option output package page parse path project property query queue read request "
    "resource response result schema server service session set size source state status stream "
    "string system table test text thread time type update user util value version view window with "
    "worker write"
).split()

# A state index is a character's code point offset from "*", the start-of-string marker.
_START_SYMBOL = "*"
_N_STATES = ord("z") - ord(_START_SYMBOL) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """Natural log-likelihood ratio (random vs. ordinary) of each character transition."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Train on ``value, is_random`` rows, skipping nulls and unsupported characters."""
        value = concat(
            lit(_START_SYMBOL), regexp_replace("value", f"[^{CHARACTERS}]", "")
        )
        bigrams = explode(regexp_extract_all(value, lit("(?=(..))"), 1)).alias("pair")
        bigram_counts = (
            samples.select("is_random", bigrams)
            .groupBy("is_random", "pair")
            .count()
            .collect()
        )
        random_probs, ordinary_probs = (
            _estimate_transition_probabilities(
                {pair: n for is_random, pair, n in bigram_counts if is_random is label}
            )
            for label in (True, False)
        )
        log_ratios = [0.0] * _N_STATES**2
        for (prev_char, next_char), probability in random_probs.items():
            index = (
                (ord(prev_char) - ord(_START_SYMBOL)) * _N_STATES
                + ord(next_char)
                - ord(_START_SYMBOL)
            )
            log_ratios[index] = round(
                math.log(probability / ordinary_probs[prev_char + next_char]), 4
            )
        return cls(log_ratios)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file so that later scans score strings consistently."""
        filesystem.require_absent(spark, path)
        filesystem.write_json(spark, path, {"log_ratios": list(self.log_ratios)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RandomnessModel:
        return cls(filesystem.read_json(spark, path)["log_ratios"])

    def log_ratio(self, value: Column) -> Column:
        """Score a string of :data:`CHARACTERS`: positive suggests random, negative ordinary."""
        lookup_table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def add_transition(acc: Column, character: Column) -> Column:
            state = F.ascii(character) - ord(_START_SYMBOL)
            total = acc["total"] + get(lookup_table, acc["state"] * _N_STATES + state)
            return struct(state.alias("state"), total.alias("total"))

        initial = struct(lit(0).alias("state"), lit(0.0).alias("total"))
        return aggregate(split(value, ""), initial, add_transition)["total"]


def generate_labeled_samples(
    docs: DataFrame, n_samples: int = 20_000, n_documents: int = 1_000
) -> DataFrame:
    """Generate synthetic training data, with up to about ``n_samples`` rows per label.

    Random strings are hash digests in common encodings. Identifiers follow common naming styles and
    are built from :data:`COMMON_WORDS` and the words in a sample of about ``n_documents`` documents.
    """
    spark = docs.sparkSession
    sample_modulus = math.ceil(max(docs.count(), 1) / n_documents)
    sampled_docs = docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(sample_modulus)) == 0
    )
    word_pattern = lit(r"(?<![A-Za-z0-9+/])[A-Za-z][a-z]{1,40}(?![A-Za-z0-9+/])")
    corpus_words = sampled_docs.select(
        explode(regexp_extract_all("text", word_pattern, 0)).alias("word")
    ).distinct()
    common_words = spark.range(n_samples // 32).select(
        _pick_common_word(col("id")).alias("word"), "id"
    )
    words = (
        corpus_words.select(lower("word").alias("word"), xxhash64("word").alias("id"))
        .orderBy("id")
        .limit(n_samples // 16)
        .unionByName(common_words)
    )
    identifiers = words.select(
        explode(_generate_identifiers(col("word"), col("id"))).alias("value")
    )
    return identifiers.withColumn("is_random", lit(False)).unionByName(
        _generate_random_strings(spark, n_samples).withColumn("is_random", lit(True))
    )


def _pick_common_word(seed: Column) -> Column:
    words = split(lit(" ".join(COMMON_WORDS)), " ")
    return get(words, pmod(F.hash(seed), lit(len(COMMON_WORDS))))


def _generate_identifiers(word: Column, seed: Column) -> Column:
    common_word = _pick_common_word(xxhash64(seed))
    number = pmod(xxhash64(seed), lit(10**9)).cast("string")
    symbol = substring(lit(SYMBOLS), pmod(seed, lit(len(SYMBOLS))).cast("int") + 1, 1)
    return array(
        word,
        initcap(word),
        concat(word, common_word),
        concat(common_word, initcap(word)),
        concat(initcap(word), initcap(common_word)),
        concat_ws("_", word, common_word),
        upper(concat_ws("_", common_word, word)),
        concat_ws(
            "-", common_word, word, substring(number, 1, 4), substring(number, 5, 2)
        ),
        concat_ws("/", word, common_word, substring(number, 1, 4), word),
        number,
        concat(repeat(symbol, 4), word),
    )


def _generate_random_strings(spark: SparkSession, n_samples: int) -> DataFrame:
    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(substring(digest, 1, 48)))
    encodings = [
        substring(digest, 1, 24),
        upper(substring(digest, 25, 12)),
        base64,
        translate(reverse(base64), "+/", "-_"),
        translate(upper(base64), "+/", ""),
    ]
    return spark.range(n_samples // len(encodings)).select(
        explode(array(*encodings)).alias("value")
    )


def _estimate_transition_probabilities(counts: Mapping[str, int]) -> dict[str, float]:
    """Estimate P(next | previous) for every bigram, interpolated with character class probabilities.

    The smoothing prevents a bigram that is missing from the samples from counting as strong evidence.
    """
    char_to_class = {_START_SYMBOL: _START_SYMBOL} | {
        char: char_class for char_class in CHARACTER_CLASSES for char in char_class
    }
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (prev_char, next_char), n in counts.items():
        char_totals[prev_char] += n
        class_totals[char_to_class[prev_char]] += n
        class_pair_counts[char_to_class[prev_char], char_to_class[next_char]] += n

    probabilities = {}
    n_classes = len(CHARACTER_CLASSES)
    for prev_char, prev_class in char_to_class.items():
        bigram_weight = 0.6 * char_totals[prev_char] / (char_totals[prev_char] + 100)
        for next_class in CHARACTER_CLASSES:
            class_prob = (class_pair_counts[prev_class, next_class] + 1) / (
                class_totals[prev_class] + n_classes
            )
            # Mix in a uniform distribution so one or two rare class transitions cannot dominate.
            backoff_prob = (0.96 * class_prob + 0.04 / n_classes) / len(next_class)
            for next_char in next_class:
                observed_prob = counts.get(prev_char + next_char, 0) / max(
                    char_totals[prev_char], 1
                )
                probabilities[prev_char + next_char] = (
                    bigram_weight * observed_prob + (1 - bigram_weight) * backoff_prob
                )
    return probabilities
