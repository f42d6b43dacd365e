"""Quality rules whose thresholds follow each language and source.

Every document is measured once: words, symbols, repeated lines and repeated
five-word windows.  Quantile sketches of the measures are built per language
and source and merged into sketches per language.  Where a sketch shows a gap
above the usual values, the limit lies in that gap, and documents beyond it are
rejected.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.llm.tables import keep_large, keep_side, keep_small, read_table, with_free_names, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# measure -> (its value, the narrowest gap that tells documents apart and not just roundings of short texts)
RULES: dict[str, tuple[str, float]] = {
    "symbol_share": ("n_symbols / word_chars", 0.02),
    "capital_share": ("n_capitals / word_chars", 0.03),
    "word_length": ("word_chars / n_words", 0.5),
    "repeat_share": ("n_repeat_words / n_words", 0.05),
}
# Quantiles between which a gap is looked for: from the median up to the last fiftieth.
RANKS = [k / 100 for k in range(50, 99)]
# A rule may not reject more than the rest of a source's documents.
KEPT_RANK = 0.8
# A source with this many documents has half a say in its limit, its whole language the other half.
PEERS = 100


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``_n_repeat``: how many of ``_words`` lie in a five-word window that the text holds twice or more.

    Hashed windows settle the common case, a text without any repeat; the
    windows themselves are compared only where their hashes agree.  Each step is
    a column of its own, so that it is computed once and not for every element.
    """
    tokens = F.col("_words")
    n_windows = F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0))
    hashes = F.slice(F.transform("_word_hashes", lambda h, i: F.xxhash64(
        h, *[F.get("_word_hashes", i + k) for k in range(1, WINDOW)])), 1, n_windows)
    by_hash = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(entries: str, key: str) -> Column:
        """The entries of a sorted array that share ``key`` with a neighbour."""
        def has_twin(entry: Column, i: Column) -> Column:
            before, after = (F.get(entries, j)[key] == entry[key] for j in (i - 1, i + 1))
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
        return F.filter(entries, has_twin)

    windows = F.sort_array(F.transform(repeated("_by_hash", "hash"), lambda w: F.struct(
        F.array_join(F.slice(tokens, w["at"] + 1, WINDOW), " ").alias("window"), w["at"].alias("at"))))
    # in text order, a window adds its words up to where the last one ended
    covered = F.aggregate(
        F.sort_array(F.transform(repeated("_windows", "window"), lambda w: w["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"])
    return (docs.withColumn("_word_hashes", F.transform(tokens, lambda w: F.xxhash64(w)))
            .withColumn("_hashes", hashes)
            .withColumn("_by_hash", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), by_hash))
            .withColumn("_windows", windows)
            .withColumn("_n_repeat", F.coalesce(covered, F.lit(0)))
            .drop("_word_hashes", "_hashes", "_by_hash", "_windows"))


def measure(docs: DataFrame) -> DataFrame:
    """Add ``_quality``, a struct of the counts of each whole text (null counts as empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_of = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", ""))
    tokens = F.col("_words")
    split = with_repeats(docs.withColumns({"_words": words(F.col("text")), "_lines": lines}))
    return split.withColumn("_quality", F.struct(
        F.size(tokens).cast("bigint").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
        n_of(SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.col("_n_repeat").cast("bigint").alias("n_repeat_words"),
        n_of("A-Z").cast("bigint").alias("n_capitals"),
    )).drop("_words", "_lines", "_n_repeat")


def rule_values() -> dict[str, Column]:
    """The rules' measures of one document, null where it has no words."""
    counts = {name: F.col(f"_quality.{name}") for name in [*COUNTS, "n_capitals"]}
    values = {}
    for name, (ratio, _) in RULES.items():
        top, bottom = ratio.split(" / ")
        values[name] = F.try_divide(counts[top].cast("double"), counts[bottom])
    return values


def base_failed() -> Column:
    """Rejected whatever the peers are like: under ten words, or over a fifth of them repeated."""
    q = F.col("_quality")
    return (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])


def gap_limit(sketch: Column, least: float) -> Column:
    """The middle of the lowest gap in a sketched distribution, null if it has none.

    A gap is a step between neighbouring quantiles that is wider than the whole
    range from the median up to it, and than ``least``: the documents beyond are
    of another kind, however few or many symbols their peers use.
    """
    quantiles = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, RANKS)))
    steps = F.transform(quantiles, lambda upper, i: F.struct(
        upper.alias("upper"), F.get(quantiles, i - 1).alias("lower"), F.get(quantiles, F.lit(0)).alias("median")))
    gaps = F.filter(steps, lambda s: s["upper"] - s["lower"] > s["lower"] - s["median"] + F.lit(least))
    first = F.get(gaps, F.lit(0))
    return (first["upper"] + first["lower"]) / 2


def learn_limits(measured: DataFrame) -> DataFrame:
    """The highest usual value of each measure, per language and source (null: any value is).

    Documents that fail the fixed rules are left out.  One sketch per group is
    built in the tasks and merged; a language's sketch merges its sources'.  A
    source's limit lies between its own and its language's, the nearer to its
    own the more documents it has.
    """
    values = rule_values()
    by_source = (measured.filter(~base_failed()).groupBy("lang", "source")
                 .agg(F.count(F.lit(1)).alias("n"),
                      *[F.kll_sketch_agg_double(value).alias(name) for name, value in values.items()]))
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in values])
    joined = by_source.join(by_lang, by_source["lang"].eqNullSafe(by_lang["lang"])).drop(by_lang["lang"])
    limits = joined.select("*", *[gap_limit(F.col(name + of), RULES[name][1]).alias(f"{name}_limit{of}")
                                  for name in values for of in ("", "_all")])

    def limit(name: str) -> Column:
        own, common = F.col(f"{name}_limit"), F.col(f"{name}_limit_all")
        mixed = F.coalesce((own * F.col("n") + common * PEERS) / (F.col("n") + PEERS), own, common)
        return F.when(mixed.isNotNull(), F.greatest(mixed, F.kll_sketch_get_quantile_double(name, F.lit(KEPT_RANK))))

    return limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                         *[limit(name).alias(f"_max_{name}") for name in values])


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``_kept``: false for documents that fail the fixed rules or exceed a limit of their group."""
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    above = F.lit(False)
    for name, value in rule_values().items():
        above = above | F.coalesce(value > F.col(f"_max_{name}"), F.lit(False))
    return (measured.join(keep_side(limits), same_group, "left").withColumn("_kept", ~base_failed() & ~above)
            .drop(*limits.columns))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns, whatever their names.

    Null and empty texts have no words and go; repeated rows are judged alike,
    long texts as a whole.  A null language or source is a group like any other.
    An empty table stays empty.
    """
    def keep(docs: DataFrame) -> DataFrame:
        measured = keep_large(measure(docs), "measured")  # measured once: every rule reads the counts many times
        return judge(measured, learn_limits(measured)).filter("_kept").select(*docs.columns)

    return with_free_names(docs, keep)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = keep_small(measure(docs).drop("text"))
    return judge(measured, learn_limits(measured)).select(
        "doc_id", *[f"_quality.{name}" for name in COUNTS], base_failed().alias("base_failed"),
        F.col("_kept").alias("kept"), *[value.alias(name) for name, value in rule_values().items()])
