"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Both chains are fitted on labelled samples using DataFrame functions. The trained model stores one
log-likelihood ratio per pair of ASCII characters, which a column expression sums over a token.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.functions.evaluation import collection_literal
from studbook.llm.columns import let
from studbook.llm.sampling import sample_distinct

SAMPLE_DOCUMENTS = 1000
SAMPLE_TOKENS = 20_000

_N_CODES = 128
_TOKEN_START = b"\0"
_NATS_PER_LEVEL = 0.125
_ZERO_LEVEL = 64

# Additive smoothing gives unseen transitions a small, non-zero probability.
_SMOOTHING = 0.25

# Common identifier words. These avoid false positives on code when the training corpus is prose.
_PROGRAMMING_WORDS = """
    abstract access account adapter add address amd64 api application array async auth backup base64
    batch body buffer build byte cache callback channel check class client close column command
    component config connection content context controller count create cursor data debug default
    delete deploy document download driver element encode engine error event exception execute
    export factory field file filter format frame function get global graph group handler hash
    header helper html http id image index info init input int32 invalid item java job json key
    layout length lib line link list load local lock log main manager map max message method min
    model module name network next node null number object offset option output package page param
    parse path plugin pool prod project proxy python query queue read record release request
    response result route row schema search server service session set sha256 size socket source
    sql src start state status stream string system table task test text thread time type update
    url user utf8 util v2 value version view widget window worker write x86 xml zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Stores ``log P(b | a, random) - log P(b | a, ordinary)`` at index ``128 * a + b``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats. Positive means more likely random."""
        # Quantise each ratio to one byte, so the model is a small literal with constant-time lookup.
        levels = (
            round(ratio / _NATS_PER_LEVEL) + _ZERO_LEVEL for ratio in self.log_ratios
        )
        lookup_table = F.lit(
            bytes(min(max(level, 0), _N_CODES - 1) for level in levels)
        )

        def add_transition_score(acc: Column, transition: Column) -> Column:
            return acc + _byte_at(lookup_table, transition) - _ZERO_LEVEL

        return (
            F.aggregate(
                _transition_indices(token), F.lit(0).cast("long"), add_transition_score
            )
            * _NATS_PER_LEVEL
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both chains on rows of ``token`` and ``is_secret``. Rows with a null are ignored."""
    transitions_df = samples.dropna(subset="is_secret").select(
        "is_secret", F.explode(_transition_indices(F.col("token"))).alias("step")
    )
    transition_counts = Counter()
    state_counts = Counter()
    for is_secret, transition, count in (
        transitions_df.groupBy("is_secret", "step").count().collect()
    ):
        transition_counts[is_secret, transition] = count
        state_counts[is_secret, transition // _N_CODES] += count
    if {is_secret for is_secret, _ in transition_counts} != {False, True}:
        raise ValueError("The samples must hold both secrets and ordinary identifiers.")

    def log_prob(is_secret: bool, transition: int) -> float:
        total = state_counts[is_secret, transition // _N_CODES] + _SMOOTHING * _N_CODES
        return math.log((transition_counts[is_secret, transition] + _SMOOTHING) / total)

    transitions = range(_N_CODES**2)
    return SecretModel(
        tuple(log_prob(True, t) - log_prob(False, t) for t in transitions)
    )


def build_training_samples(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    n_tokens: int = SAMPLE_TOKENS,
) -> DataFrame:
    """Generate synthetic samples for ``train_secret_model`` when no labelled data is available.

    Positive samples are ``n_tokens`` random strings in common encodings. Negative samples are
    identifiers and numbers: at most ``n_tokens`` built from the words of ``max_documents`` texts,
    and another ``n_tokens`` built from programming words.
    """
    spark = docs.sparkSession
    texts = sample_distinct(docs.select("text"), max_documents)
    trigrams = F.regexp_extract_all(
        "text", F.lit(r"(?<= )(?:[a-z]{1,20} ){2}[a-z]{1,20}(?= )"), 0
    )
    prose_phrases = texts.select(F.explode(trigrams).alias("words")).orderBy(
        F.xxhash64("words")
    )

    vocabulary = collection_literal(_PROGRAMMING_WORDS, "array<string>")
    word_indices = [
        F.pmod(F.hash("id", F.lit(i)), len(_PROGRAMMING_WORDS)) for i in range(3)
    ]
    code_phrases = spark.range(n_tokens).select(
        F.concat_ws(" ", *(F.get(vocabulary, idx) for idx in word_indices))
    )

    phrases = prose_phrases.limit(n_tokens).union(code_phrases)
    negatives = phrases.select(
        _generate_identifier(F.col("words")).alias("token"), F.lit(False)
    )
    return (
        _generate_random_strings(spark, n_tokens)
        .withColumn("is_secret", F.lit(True))
        .union(negatives)
    )


def _transition_indices(token: Column) -> Column:
    """Return a token's transition indices from the start state. Non-ASCII bytes share one code."""

    def encode_transitions(token_bytes: Column) -> Column:
        def code_at(idx: Column) -> Column:
            return F.least(_byte_at(token_bytes, idx), F.lit(_N_CODES - 1))

        placeholders = F.array_repeat(F.lit(None), F.length(token_bytes) - 1)
        return F.transform(
            placeholders, lambda _, idx: code_at(idx) * _N_CODES + code_at(idx + 1)
        )

    return let(F.concat(F.lit(_TOKEN_START), token.cast("binary")), encode_transitions)


def _byte_at(binary: Column, idx: Column) -> Column:
    return F.ascii(F.substring(binary, idx + 1, 1).cast("string"))


def _choose_by_hash(choices: list[Column], key: Column) -> Column:
    return F.get(
        F.array(*choices), F.pmod(F.hash(key, F.lit(len(choices))), len(choices))
    )


def _generate_identifier(words: Column) -> Column:
    """Convert space-separated words to an identifier in a common style, a number or filler text."""

    def join_words(text: Column, separator: str) -> Column:
        return F.replace(text, F.lit(" "), F.lit(separator))

    digits = F.shiftrightunsigned(F.xxhash64(words), 1).cast("string")
    pascal_case = join_words(F.initcap(words), "")
    styles = [
        *(join_words(words, separator) for separator in ("", "_", "-", "/")),
        pascal_case,
        F.concat(F.left(words, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        join_words(F.initcap(words), "_"),
        join_words(F.upper(words), "_"),
        F.concat(pascal_case, F.right(digits, F.lit(2))),
        F.concat_ws("_", join_words(words, "_"), F.right(digits, F.lit(4))),
        F.concat_ws("-", F.right(digits, F.lit(4)), join_words(words, "-")),
        F.regexp_replace(
            digits,
            r"(\d{4})(?=\d)",
            _choose_by_hash([F.lit("$1-"), F.lit("$1/")], digits),
        ),
        digits,
        F.repeat(F.substring(F.base64(F.unhex(F.md5(words))), 1, 1), 6),
        F.repeat(_choose_by_hash(list(map(F.lit, "-_/+0")), digits), 6),
    ]
    return _choose_by_hash(styles, words)


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    hexadecimal = F.sha2(F.col("id").cast("string"), 384)
    base64 = F.base64(F.unhex(hexadecimal))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    token = F.left(_choose_by_hash(encodings, F.col("id")), F.lit(32))
    return spark.range(count).select(token.alias("token"))
