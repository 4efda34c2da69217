"""Quality rules with thresholds fitted to the corpus, per language and source.

German words are longer than English ones, and a programming forum has more symbols than a newspaper, so a global
threshold does not work. Quartiles of each statistic are estimated per group with a quantile sketch, and a document
fails a rule if it is an outlier in its group. A clean group therefore loses no documents; a mostly low-quality group
skews its own thresholds, and needs the classifier or a URL rule instead. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.llm import quantile_sketch
from tallywheel.llm.columns import (
    WORD_PATTERN,
    pack_input_columns,
    sanitize_text,
    unpack_input_columns,
    split_words,
)
from tallywheel.operators.frames import explode_rows, join_null_safe
from tallywheel.session import materialize_as_table

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_COLUMNS = ("base_failed", "failed_rules", "kept")


@dataclass(frozen=True)
class Rule:
    """A threshold rule on the ratio ``part / whole``. The ratio is 0 when the denominator is 0.

    Each threshold is at least ``least_margin`` beyond its quartile; otherwise a group in which most documents have no
    symbols would reject a document for a single ampersand.
    """

    name: str
    part: str
    whole: str
    least_margin: float
    has_lower_limit: bool = False

    def ratio(self) -> Column:
        return F.coalesce(F.try_divide(self.part, self.whole), F.lit(0.0))


RULES = (
    Rule(
        "word_length", "word_chars", "n_words", least_margin=1.25, has_lower_limit=True
    ),
    Rule("symbols", "n_symbols", "n_words", least_margin=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", least_margin=0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", least_margin=0.4),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for document quality filtering.

    ``min_words`` and ``max_repeat_percent`` are base checks applied to every group; documents that fail them are
    excluded from threshold fitting. Thresholds are ``reach`` interquartile ranges beyond the quartiles. A group with
    fewer than ``min_documents`` falls back to the thresholds of its parent group, which drops the last of ``groups``.
    """

    groups: Sequence[str] = ("lang", "source")
    rules: Sequence[Rule] = RULES
    reach: float = 3.0
    min_documents: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50

    def base_failed(self) -> Column:
        word_count = F.col("n_words")
        return (word_count < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the count columns used by the rules. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs at least twice.
    """
    split_df = pack_input_columns(docs, text=sanitize_text(text_col)).withColumns(
        {
            "words": split_words(F.col("text")),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("windows")),
    }
    trigrams_df = split_df.withColumn("windows", _sorted_trigrams(F.col("words")))
    return unpack_input_columns(
        trigrams_df.withColumns(
            {name: count.cast("long") for name, count in counts.items()}
        ),
        *STATISTIC_COLUMNS,
    )


def sketch_ratios(
    stats_df: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per group and ``rule``. Sketches from multiple batches can be stored and unioned."""
    ratios = explode_rows(
        {"rule": F.lit(rule.name), "ratio": rule.ratio()} for rule in policy.rules
    )
    eligible_df = stats_df.filter(~policy.base_failed()).select(*policy.groups, ratios)
    return quantile_sketch.build_sketches(
        eligible_df, [*policy.groups, "rule"], "ratio"
    )


def fit_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute the ``lower`` and ``upper`` thresholds for each group and ``rule``."""
    group_cols = list(policy.groups)
    joined_df = sketches.select(*group_cols, "rule").distinct()
    quartile_cols = []
    for depth in range(len(group_cols), -1, -1):
        keys = [*group_cols[:depth], "rule"]
        quartiles = quantile_sketch.quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        has_enough_docs = F.col("count") >= (policy.min_documents if depth else 0)
        quartile_cols.append(f"quartiles_{depth}")
        level_df = quartiles.select(
            *keys,
            F.when(has_enough_docs, F.struct("q1", "q3")).alias(quartile_cols[-1]),
        )
        joined_df = join_null_safe(joined_df, level_df, keys)

    q1 = F.coalesce(*quartile_cols)["q1"]
    q3 = F.coalesce(*quartile_cols)["q3"]
    min_margin = F.coalesce(
        *(
            F.when(F.col("rule") == rule.name, rule.least_margin)
            for rule in policy.rules
        )
    )
    margin = F.greatest(policy.reach * (q3 - q1), min_margin)
    two_sided = F.col("rule").isin(
        [rule.name for rule in policy.rules if rule.has_lower_limit]
    )
    lower = F.when(two_sided, q1 - margin).otherwise(0.0)
    return joined_df.select(
        *group_cols, "rule", lower.alias("lower"), (q3 + margin).alias("upper")
    )


def apply_thresholds(
    stats_df: DataFrame, thresholds: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept``. Groups without thresholds get only the base checks."""
    group_key = F.struct(*policy.groups)
    thresholds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("lower", "upper")))
    )
    # Materialize so Spark knows the size: it broadcasts when there are few groups, and splits skewed ones otherwise.
    thresholds = materialize_as_table(
        thresholds.groupBy(group_key.alias("group")).agg(
            thresholds_by_rule.alias("limits")
        )
    )

    def name_if_failed(rule: Rule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(
            ~rule.ratio().between(bounds["lower"], bounds["upper"]), rule.name
        )

    joined_df = pack_input_columns(
        stats_df, group=group_key, **{name: F.col(name) for name in STATISTIC_COLUMNS}
    ).join(thresholds, "group", "left")
    failed_rules = F.array_compact(F.array(*map(name_if_failed, policy.rules)))
    evaluated_df = joined_df.withColumns(
        {"base_failed": policy.base_failed(), "failed_rules": failed_rules}
    )
    return unpack_input_columns(
        evaluated_df.withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
        ),
        *VERDICT_COLUMNS,
    )


def evaluate_rules(
    stats_df: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Fit thresholds to the output of ``with_statistics`` and apply them to the same rows.

    A null language or source forms its own group. Duplicate rows are each counted and get the same verdict. The
    input is materialized once for the two passes, so drop the text column first if only verdicts are needed.
    """
    stats_df = materialize_as_table(stats_df)
    sketches = materialize_as_table(sketch_ratios(stats_df, policy))
    return apply_thresholds(stats_df, fit_thresholds(sketches, policy), policy)


def filter_passing_documents(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy(), text_col: str = "text"
) -> DataFrame:
    """Return the documents that pass ``evaluate_rules``, with exactly their input columns."""
    packed_df = docs.select(F.struct("*").alias("document"), text_col, *policy.groups)
    return (
        evaluate_rules(with_statistics(packed_df, text_col).drop(text_col), policy)
        .filter("kept")
        .select("document.*")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return every word trigram with its start position, sorted so that equal trigrams are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [
        F.slice(words, position, count).alias(f"word_{position}")
        for position in (1, 2, 3)
    ]
    starts = F.slice(F.sequence(F.lit(0), count), 1, count)
    return F.sort_array(
        F.arrays_zip(F.arrays_zip(*shifted).alias("words"), starts.alias("start"))
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        prev_trigram = F.get(trigrams, index - 1)
        next_trigram = F.get(trigrams, index + 1)
        return (trigram["words"] == prev_trigram["words"]) | (
            trigram["words"] == next_trigram["words"]
        )

    covered_positions = F.transform(
        F.filter(trigrams, is_repeated),
        lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
