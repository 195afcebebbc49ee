"""Rule-based quality filters that measure a document's divergence from its language baseline.

Character-class and function-word histograms are compared with the baseline by Jensen-Shannon
distance. Only built-in Spark expressions are used: scoring takes a single pass with no Python on
the executors, and the texts are not shuffled for the baseline join.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.documents import WORD_PATTERN, let, normalize_whitespace
from fieldbook.operators.skew import lookup, top_per_group
from fieldbook.sources.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
# Lowercase letters, uncased letters and whitespace make up most of a text, so strip them first.
# The most frequent ones use an explicit character list, which is much faster to match.
COMMON_CHARS_PATTERN = "[ abcdefghijklmnopqrstuvwxyz]+"
PLAIN_CHARS_PATTERN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Uppercase letters, digits and prose punctuation. Anything left over counts as other symbols.
RARE_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    "[.,;:!?'\"()¿¡«»‘’“”…–—、。，-]+",
)
# A language's function words are approximated by its most frequent short words.
SHORT_WORD_PATTERN = r" ([a-z\p{L}\p{M}]{1,4}+)(?= )"
UNDETERMINED_LANG = "und"
# Each baseline is about 1 KB. Above this count, use a shuffle join instead of a broadcast.
MAX_BROADCAST_REFERENCES = 20_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A histogram is checked only if the text has at least `min_class_chars` characters or
    `min_histogram_words` words, respectively. Sampling noise alone gives a sample of size n a
    divergence of about 1/n, so each squared distance threshold is raised by `chance` / n.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_class_chars: int = 100
    min_histogram_words: int = 30
    max_class_distance: float = 0.16
    max_word_distance: float = 0.25
    chance: float = 8.0


def learn_language_baselines(
    docs: DataFrame, n_common_words: int = 20, min_words: int = 2000
) -> DataFrame:
    """Compute baseline histograms per `lang` from all its texts. Null is a separate language.

    `class_shares` are medians across documents, which makes them robust to outliers. `word_shares`
    holds the relative frequency of each of the most common `words` (ties broken by code-point
    order), then that of all other words combined. Languages with fewer than `min_words` words in
    total have too little data and are omitted.
    """
    lang = F.coalesce("lang", F.lit(UNDETERMINED_LANG))
    text = F.col("text")
    normalized = F.col("spaced")
    texts = docs.select(
        lang.alias("lang"), text, normalize_whitespace(text).alias("spaced")
    )
    doc_stats = (
        texts.filter(text.rlike(WORD_PATTERN))
        .withColumn("word_chars", _count_word_chars(normalized))
        .select(
            "lang",
            (F.length(normalized) - F.col("word_chars") - 1).alias("n_words"),
            class_shares(text, F.col("word_chars")).alias("shares"),
        )
    )
    # Round to thousandths so that the exact median buffers at most 1,001 distinct values.
    medians = [
        F.median(F.rint(1000 * F.col("shares")[i]))
        for i in range(len(RARE_CLASS_PATTERNS) + 3)
    ]
    lang_stats = (
        doc_stats.groupBy("lang")
        .agg(F.sum("n_words").alias("n_words"), F.array(*medians).alias("medians"))
        .filter(F.col("n_words") >= min_words)
    )
    short_word = F.explode(
        F.regexp_extract_all(normalized, F.lit(SHORT_WORD_PATTERN))
    ).alias("word")
    word_counts = texts.select("lang", short_word).groupBy("lang", "word").count()
    top_words = (
        top_per_group(
            word_counts, ["lang"], [F.desc("count"), "word"], n_common_words, "rank"
        )
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("word", "count"))).alias("common"))
    )
    words, counts = (
        F.coalesce(f"common.{field}", F.array()) for field in ("word", "count")
    )
    other_count = F.array(F.col("n_words") - _array_sum(counts))
    return materialize(
        lang_stats.join(top_words, "lang", "left").select(
            "lang",
            _normalize_counts(F.col("medians")).alias("class_shares"),
            words.alias("words"),
            _normalize_counts(F.concat(counts, other_count)).alias("word_shares"),
        )
    )


def assess_quality(
    docs: DataFrame, baselines: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row as a `document` struct with a `verdict` of counts, two distances and `kept`.

    `base_failed` flags texts that are too short or too repetitive; null and empty texts have no
    words and therefore fail. Each full text is compared only with the baseline for its own `lang`.
    A distance is null if there is no baseline or the text is below the minimum length. Distances
    that are null or exactly at the threshold do not reject a document. Duplicate rows get the same
    verdict, and extra columns pass through regardless of their names.
    """
    if baselines.count() <= MAX_BROADCAST_REFERENCES:
        baselines = F.broadcast(baselines)
    lang = F.coalesce("lang", F.lit(UNDETERMINED_LANG)).alias("lang")
    joined = lookup(
        docs.select(F.struct("*").alias("document"), lang), baselines, "lang"
    )
    text = F.coalesce("document.text", F.lit(""))

    def compute_metrics(normalized: Column, word_chars: Column) -> Column:
        n_words = F.length(normalized) - word_chars - 1
        n_repeat_words = count_repeated_words(normalized, rules.repeat_window)
        word_histogram = F.when(
            F.isnotnull("words"), word_shares(normalized, n_words, F.col("words"))
        )
        return F.struct(
            n_words.cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            n_repeat_words.cast("long").alias("n_repeat_words"),
            F.length(text).alias("n_chars"),
            js_divergence(class_shares(text, word_chars), F.col("class_shares")).alias(
                "by_class"
            ),
            js_divergence(word_histogram, F.col("word_shares")).alias("by_word"),
        )

    def apply_rules(metrics: Column) -> Column:
        base_failed = (metrics.n_words < rules.min_words) | (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        class_divergence = F.when(
            metrics.n_chars >= rules.min_class_chars, metrics.by_class
        )
        word_divergence = F.when(
            metrics.n_words >= rules.min_histogram_words, metrics.by_word
        )
        noise_factor = F.lit(rules.chance)
        class_threshold = rules.max_class_distance**2 + F.try_divide(
            noise_factor, metrics.n_chars
        )
        word_threshold = rules.max_word_distance**2 + F.try_divide(
            noise_factor, metrics.n_words
        )
        diverges = (class_divergence > class_threshold) | (
            word_divergence > word_threshold
        )
        return F.struct(
            metrics.n_words.alias("n_words"),
            metrics.word_chars.alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            metrics.n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & ~F.coalesce(diverges, F.lit(False))).alias("kept"),
            F.sqrt(class_divergence).alias("class_distance"),
            F.sqrt(word_divergence).alias("word_distance"),
        )

    doc_metrics = let(
        normalize_whitespace(text),
        lambda x: let(_count_word_chars(x), partial(compute_metrics, x)),
    )
    return joined.select("document", let(doc_metrics, apply_rules).alias("verdict"))


def js_divergence(histogram: Column, baseline: Column) -> Column:
    """Return the Jensen-Shannon divergence (the squared distance) of two histograms, in bits."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        histogram, baseline, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
    )
    return F.abs(_array_sum(terms))


def class_shares(text: Column, word_chars: Column) -> Column:
    """Return the fractions of whitespace, lowercase, `RARE_CLASS_PATTERNS` and other symbols."""

    def count_remaining(remainder: Column, patterns: tuple[str, ...]) -> Column:
        if not patterns:
            return F.array(F.length(remainder), F.lit(0))
        stripped = F.regexp_replace(remainder, patterns[0], "")
        return F.concat(
            F.array(F.length(remainder)),
            let(stripped, lambda x: count_remaining(x, patterns[1:])),
        )

    def to_histogram(lengths: Column) -> Column:
        sizes = [lengths[i] for i in range(len(RARE_CLASS_PATTERNS) + 4)]
        return F.array(
            *[(a - b) / F.greatest(sizes[0], F.lit(1)) for a, b in pairwise(sizes)]
        )

    rare_chars = F.regexp_replace(
        F.regexp_replace(text, COMMON_CHARS_PATTERN, ""), PLAIN_CHARS_PATTERN, ""
    )
    remaining_lengths = let(
        rare_chars, lambda x: count_remaining(x, RARE_CLASS_PATTERNS)
    )
    return let(
        F.concat(F.array(F.length(text), word_chars), remaining_lengths), to_histogram
    )


def word_shares(normalized: Column, n_words: Column, common: Column) -> Column:
    """Return the relative frequency of each `common` word, then that of all other words combined.

    `normalized` must be the output of `normalize_whitespace`.
    """

    def to_histogram(matches: Column) -> Column:
        counts = F.transform(
            common, lambda word: F.size(matches) - F.size(F.array_remove(matches, word))
        )
        counts = F.array_append(counts, n_words - F.size(matches))
        return F.transform(counts, lambda count: count / F.greatest(n_words, F.lit(1)))

    pattern = F.concat(
        F.lit(r" (\Q"), F.array_join(common, r"\E|\Q"), F.lit(r"\E)(?= )")
    )
    return let(F.regexp_extract_all(normalized, pattern), to_histogram)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def count_repeated_words(normalized: Column, window: int) -> Column:
    """Count the words covered by an n-gram of `window` words that occurs more than once.

    `normalized` must be the output of `normalize_whitespace`.
    """

    def get_positions(indexed_ngram: Column) -> Column:
        start = F.substring_index(indexed_ngram, " ", -1).cast("int")
        return F.sequence(start, start + window - 1)

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        ngram = F.concat(F.substring_index(left, " ", window), F.lit(" "))
        return F.when(
            right.startswith(ngram), F.concat(get_positions(left), get_positions(right))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        positions = F.zip_with(
            sorted_ngrams,
            F.slice(sorted_ngrams, 2, F.size(sorted_ngrams)),
            get_duplicate_positions,
        )
        return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, start: F.concat(ngram, start.cast("string"))
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(indexed), count_covered_words)
        )

    # Extract all n-grams with one regex; a higher-order function would be interpreted per word.
    return let(
        F.regexp_extract_all(normalized, F.lit(f" (?=({'[^ ]+ ' * window}))")),
        count_from_ngrams,
    )


def _count_word_chars(normalized: Column) -> Column:
    return F.length(F.replace(normalized, F.lit(" ")))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return F.transform(
        counts, lambda count: count / F.greatest(_array_sum(counts), F.lit(1))
    )
