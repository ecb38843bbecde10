"""Quality rules in SQL functions alone: counts of repetition, and likeness to trusted text.

Words and word pairs are hashed into buckets, which gives one multinomial for trusted text and one
for the raw corpus. A document's score is its log-likelihood ratio between the two, per n-gram (Xie
et al., "Data Selection for Language Models via Importance Resampling", 2023). Texts are never
shuffled: only bucket counts are, and a row of measures per document.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import WHITESPACE, let, text_or_empty, split_words
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.sources.scratch import Staged

SYMBOLS = "#*$%&|<>"

# Ratios are whole millionths of a nat, so that a document's sum is exact in any order.
_UNITS_PER_NAT = 1_000_000


@dataclass(frozen=True)
class QualityThresholds:
    """What a document needs to be kept. `min_log_ratio` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LogRatios:
    """The `log_ratio` of each `bucket` from 0 up to `buckets`, as the `rows` of a table."""

    buckets: int
    rows: DataFrame


def fit_log_ratios(
    docs: DataFrame,
    is_trusted: Column,
    is_raw: Column | bool = True,
    buckets: int = 1 << 17,
    smoothing: float = 2.0,
) -> LogRatios:
    """Per bucket, the log of its probability in the trusted texts over that in the raw ones.

    Every n-gram of both is counted, in one pass. The raw counts lose one each, so that an n-gram is
    no evidence against its own document, and are scaled to the trusted total. Both then gain
    `smoothing`. Where evidence is thin the ratio is thus near 0, and without trusted text it is 0.
    """
    weighed = docs.select(
        split_words(text_or_empty()).alias("words"),
        F.when(F.lit(is_trusted), 1).otherwise(0).alias("trusted"),
        F.when(F.lit(is_raw), 1).otherwise(0).alias("raw"),
    )
    grams = _explode_ngram_buckets(weighed, buckets).unpivot(
        ["trusted", "raw"], None, "kind", "bucket"
    )
    zeros = docs.sparkSession.range(buckets).selectExpr(
        "int(id) bucket", "0 trusted", "0 raw"
    )
    counts = Staged(
        summarise(
            union_all([grams.dropna(), zeros]),
            ["bucket"],
            "sum(trusted) AS trusted",
            "sum(raw) AS raw",
        ),
        scale="sum(trusted) / greatest(sum(raw), 1)",
    )
    expected = F.greatest(F.col("raw") - 1, F.lit(0)) * counts.figures["scale"]
    ratio = (F.col("trusted") + smoothing) / (expected + smoothing)
    return LogRatios(
        buckets, counts.rows.select("bucket", F.ln(ratio).alias("log_ratio"))
    )


def apply_rules(
    docs: DataFrame,
    log_ratios: LogRatios,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Each row's `doc_id`, with these measures of its whole text and the verdict on it.

    - `n_words`, and `word_chars`, the code points in them;
    - `n_symbols`: how often any of the `SYMBOLS` occurs;
    - `n_dup_lines`: lines with a word that equal an earlier line;
    - `n_repeat_words`: words in a three-word window that occurs more than once;
    - `base_failed`: it has too few words, or too many repeated ones;
    - `kept`: it hasn't failed, and its `log_ratio` is at least the minimum;
    - `log_ratio`: the mean of `log_ratios` over its words and word pairs.

    A null or empty text has 0 in all measures. Repeated rows and null ids stay, other columns are
    ignored, and an empty table gives no rows.
    """
    text, tokens = F.col("text"), F.col("words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(WHITESPACE)) != ""
    )
    without_symbols = reduce(F.replace, map(F.lit, SYMBOLS), text)
    measures = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
        "n_dup_lines": let(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(tokens, F.col("starts")),
    }
    # Whatever stands inside a higher-order function is interpreted. Splitting and sorting are
    # columns of their own, and n-grams are rows, so that the work per word is compiled instead.
    measured = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", split_words(text))
        .withColumn("hashes", F.transform(tokens, lambda word: F.hash(word)))
        .withColumn("starts", _sort_trigram_starts(tokens, F.col("hashes")))
        .select(
            "doc_id",
            F.xxhash64(text).alias("text_hash"),
            *(value.cast("bigint").alias(name) for name, value in measures.items()),
            "words",
        )
    )
    # Every task gets all ratios as one array, whose size the number of buckets fixes.
    entry = f"struct(bucket, int(round(log_ratio * {_UNITS_PER_NAT})) AS units)"
    table = log_ratios.rows.selectExpr(
        f"sort_array(collect_list({entry})).units"
    ).scalar()
    units = F.get(table, "single") + F.coalesce(F.get(table, "pair"), F.lit(0))
    mean = (
        F.try_divide(F.sum("units"), F.count("single") + F.count("pair"))
        / _UNITS_PER_NAT
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        _explode_ngram_buckets(measured, log_ratios.buckets)
        .withColumn("units", units)
        .groupBy("doc_id", "text_hash")
        .agg(
            *(F.first(name).alias(name) for name in measures),
            F.coalesce(mean, F.lit(0.0)).alias("log_ratio"),
            F.count_if(F.isnull("pair")).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
        .select("doc_id", *measures, "base_failed", "kept", "log_ratio")
    )


def _explode_ngram_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """A row for each of the `words`, with its bucket, `single`, and that of the `pair` it begins.

    Each input row gives exactly one without a pair: its last word, or two nulls if it has none.
    """
    word = F.col("word")
    following = F.col("following")
    shifted = F.slice("words", 2, F.size("words"))
    pairs = F.arrays_zip(F.col("words").alias("word"), shifted.alias("following"))
    others = [name for name in rows.columns if name != "words"]
    return rows.select(*others, F.inline_outer(pairs)).select(
        *others,
        F.when(word.isNotNull(), F.pmod(F.hash(word), buckets)).alias("single"),
        F.when(following.isNotNull(), F.pmod(F.hash(word, following), buckets)).alias(
            "pair"
        ),
    )


def _sort_trigram_starts(tokens: Column, hashes: Column) -> Column:
    """Where the three-word windows start, with equal ones side by side; null for fewer than two.

    Leading with the words' hashes settles most comparisons without looking at a string.
    """
    count = F.size(tokens) - 2
    lanes = (
        F.slice(values, lane, count)
        for values in (hashes, tokens)
        for lane in (1, 2, 3)
    )
    windows = F.arrays_zip(*lanes, F.sequence(F.lit(0), count - 1).alias("start"))
    return F.when(count > 1, F.sort_array(windows)["start"])


def _count_repeated_words(tokens: Column, starts: Column) -> Column:
    def repeats_the_one_before(n: Column) -> Column:
        own = F.get(starts, n)
        before = F.get(starts, n - 1)

        def same(word: int) -> Column:
            return F.get(tokens, own + word) == F.get(tokens, before + word)

        return same(2) & same(1) & same(0)

    def words_of_both(n: Column) -> Column:
        return F.array(*(starts[at] + word for at in (n - 1, n) for word in range(3)))

    repeats = F.filter(F.sequence(F.lit(1), F.size(starts) - 1), repeats_the_one_before)
    covered = F.array_distinct(F.flatten(F.transform(repeats, words_of_both)))
    return F.when(starts.isNotNull(), F.size(covered)).otherwise(0)
