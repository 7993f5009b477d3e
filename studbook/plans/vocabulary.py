"""Normalise trait spellings and synonyms to canonical traits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.functions.text import display_label
from studbook.operators.edit_distance import find_one_edit_pairs
from studbook.operators.joins import broadcast_if_small, join_lookup
from studbook.operators.rows import create_local_df
from studbook.session import checkpointed

# Canonical traits and their synonyms. Synonyms cannot be learned from the catalogue: traits that
# occur in similar contexts describe the same kind of dog, but need not have the same meaning.
SYNONYMS = {
    "affectionate": ["loving"],
    "agile": ["nimble"],
    "brave": ["courageous", "fearless"],
    "calm": ["placid"],
    "cheerful": ["merry"],
    "intelligent": ["bright", "clever", "smart"],
    "obedient": ["biddable"],
    "quick": ["fast", "swift"],
    "shy": ["timid"],
    "sociable": ["gregarious"],
    "stubborn": ["headstrong", "obstinate", "wilful", "willful"],
    "watchful": ["vigilant"],
}

# Qualifiers are learned from the data; these are always recognised, even in a small catalogue.
COMMON_QUALIFIERS = ("always", "mostly", "often", "quite", "rather", "somewhat", "very")

# These negate or nearly negate a trait, so they are never stripped.
NEGATIONS = "barely hardly less never no non not rarely scarcely seldom".split()

# A leading word is a qualifier if it precedes at least this many distinct traits.
MIN_QUALIFIED_TRAITS = 3

# A spelling is a typo of another at edit distance 1 only if the other is at least this many times
# as frequent. This avoids merging valid words such as "shy" and "sly".
MIN_TYPO_FREQUENCY_RATIO = 5


def canonical_traits(
    bridge: DataFrame, thesaurus: Mapping[str, Sequence[str]] = SYNONYMS
) -> DataFrame:
    """Map each distinct ``trait_key`` in the bridge to its ``canonical_trait``.

    Normalising whitespace, stripping a ``qualifier`` and correcting typos gives ``base_trait``,
    which the thesaurus maps to the canonical trait. ``merge_reason`` lists the steps that changed
    the value. All steps run on the vocabulary, not on the bridge's rows.
    """
    cleaned = F.trim(F.regexp_replace("trait_key", r"[\s\p{Z}]+", " "))
    spellings = (
        bridge.groupBy("trait_key")
        .agg(F.count("*").alias("n_breeds"))
        .withColumn("tidy", F.coalesce(F.nullif(cleaned, F.lit("")), "trait_key"))
    )
    stemmed = checkpointed(_split_qualifiers(checkpointed(spellings)))
    mapping = {
        word: canonical
        for canonical, synonyms in thesaurus.items()
        for word in synonyms
    }
    synonyms = create_local_df(
        bridge.sparkSession, [*mapping.items()], "base_trait string, head string"
    )
    steps = {
        "spacing": F.col("tidy") != F.col("trait_key"),
        "qualifier": F.isnotnull("qualifier"),
        "spelling": F.isnotnull("mended"),
        "synonym": F.isnotnull("head"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, step) for step, condition in steps.items())
    )
    return (
        stemmed.join(_find_typo_corrections(stemmed), "stem", "left")
        .withColumn("base_trait", F.coalesce("mended", "stem"))
        .join(synonyms, "base_trait", "left")
        .select(
            "trait_key",
            F.coalesce("head", "base_trait").alias("canonical_trait"),
            "base_trait",
            "qualifier",
            F.nullif(reasons, F.lit("")).alias("merge_reason"),
            "n_breeds",
        )
    )


def canonical_bridge(bridge: DataFrame) -> DataFrame:
    """Return the bridge deduplicated to one row per breed and canonical trait."""
    bridge = checkpointed(bridge)
    mapping = broadcast_if_small(
        canonical_traits(bridge).select("trait_key", "canonical_trait")
    )
    canonical = F.col("canonical_trait")
    return (
        join_lookup(bridge, mapping, ["trait_key"])
        .select("breed_id", canonical.alias("trait_key"), "run_date")
        .distinct()
        .select(
            "breed_id",
            "trait_key",
            display_label("trait_key").alias("trait"),
            "run_date",
        )
    )


def _split_qualifiers(spellings: DataFrame) -> DataFrame:
    """Add ``qualifier`` and ``stem``, splitting ``very loyal`` into ``very`` and ``loyal``."""
    parts = F.split("tidy", " ", 2)
    split = spellings.withColumns({"lead": F.get(parts, 0), "rest": F.get(parts, 1)})
    learned_qualifiers = (
        split.join(spellings.select(F.col("tidy").alias("rest")), "rest", "left_semi")
        .groupBy("lead")
        .agg(F.count_distinct("rest").alias("n_qualified"))
        .filter(F.col("n_qualified") >= MIN_QUALIFIED_TRAITS)
    )
    first_word = F.col("lead")
    is_candidate = F.isnotnull("n_qualified") | first_word.isin(*COMMON_QUALIFIERS)
    has_qualifier = is_candidate & ~first_word.isin(*NEGATIONS) & F.isnotnull("rest")
    return join_lookup(split, learned_qualifiers, ["lead"], "left").select(
        *spellings.columns,
        F.when(has_qualifier, first_word).alias("qualifier"),
        F.when(has_qualifier, F.col("rest")).otherwise(F.col("tidy")).alias("stem"),
    )


def _find_typo_corrections(stemmed: DataFrame) -> DataFrame:
    """Map each misspelled ``stem`` to ``mended``, the most frequent non-typo at edit distance 1."""
    stem_counts = checkpointed(
        stemmed.groupBy("stem").agg(F.sum("n_breeds").alias("n"))
    )
    pair_structs = [
        F.struct(f"{side}.n", f"{side}.stem") for side in ("first", "second")
    ]
    candidates = checkpointed(
        find_one_edit_pairs(stem_counts, "stem")
        .select(
            F.least(*pair_structs).alias("rare"),
            F.greatest(*pair_structs).alias("common"),
        )
        .filter(F.col("common.n") >= MIN_TYPO_FREQUENCY_RATIO * F.col("rare.n"))
        .select("rare.stem", F.col("common.stem").alias("mended"), "common.n")
    )
    return (
        candidates.join(
            candidates.select(F.col("stem").alias("mended")), "mended", "left_anti"
        )
        .groupBy("stem")
        .agg(F.max(F.struct("n", "mended"))["mended"].alias("mended"))
    )
