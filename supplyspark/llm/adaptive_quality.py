"""Quality rules whose limits follow each language and source.

Measures of every whole text are summarised in mergeable quantile sketches, one
per language and source. A text is rejected when a measure lies far outside the
middle half of its own group, so a source of tables or code is not judged by
the limits of a source of prose. Two fixed base rules come first: texts under
20 words, and texts of which over 30% of the words stand in repeated passages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.expressions import let
from supplyspark.llm.storage import saved, table
from supplyspark.session import work_root

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

MEASURES = ("word_length", "symbol_rate", "duplicate_line_rate", "repeat_rate")
LOW_SIDED = ("word_length",)
#: Quartile distances beyond the quartiles at which a text is an outlier.
REACH = 3.0
#: The highest accepted share of texts where the quartiles coincide, as for symbols in prose.
UPPER = 0.9
#: Groups with fewer texts take the merged sketches of their language.
MIN_GROUP = 100


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the base measures of each text; null texts have no words.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one, blank lines aside) and ``n_repeat_words`` (words inside
    eight-word windows that the text holds twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    by_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    by_lines = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return docs.withColumns({"_words": by_words, "_lines": by_lines}).withColumns({
        "n_words": F.col("_words.n_words").cast("long"),
        "word_chars": F.col("_words.word_chars").cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": F.col("_lines.n_dup_lines").cast("long"),
        "n_repeat_words": F.col("_words.n_repeat_words").cast("long"),
        "_line_count": F.col("_lines.n_lines"),
    }).drop("_words", "_lines")


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        let(_repeated_places(w), _covered)))


def _repeated_places(codes: Column) -> Column:
    """Places of the values that an array holds twice or more, in order."""
    ordered = F.sort_array(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))

    def same(codes: Column, code: Column, i: Column) -> Column:
        return F.coalesce(F.get(codes, i)["code"] == code["code"], F.lit(False))

    return F.sort_array(let(ordered, lambda o: F.transform(
        F.filter(o, lambda code, i: same(o, code, i - 1) | same(o, code, i + 1)), lambda code: code["at"])))


def _covered(places: Column) -> Column:
    """Words under windows that start at the given places."""
    steps = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    Needs ``text``, ``lang`` and ``source``; a null language or source is a
    group of its own. Other columns pass through, but for those named like a
    result, which are replaced. Repeated rows get equal verdicts. An empty
    table gives an empty result. A group of fewer than ``MIN_GROUP`` texts that
    pass the base rules is judged by the limits of its whole language.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEAT_PERCENT) * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    rates = {
        "word_length": F.col("word_chars") / words,
        "symbol_rate": F.col("n_symbols") / words,
        "duplicate_line_rate": F.col("n_dup_lines") / F.greatest("_line_count", F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
    }
    measured = with_measures(docs).withColumns({"base_failed": base_failed, "_rates": F.struct(
        *(rate.alias(name) for name, rate in rates.items()))})
    # Read back from files, so that their size is known when the join is planned.
    path = f"{work_root(docs.sparkSession)}/limits-{uuid.uuid4().hex}"
    _limits(measured.where("not base_failed").select("lang", "source", "_rates")).write.parquet(path)
    limits = docs.sparkSession.read.parquet(path)
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    # What chance alone moves in one text: the error of a mean over its words, one symbol, one line, one short passage said twice.
    noise = {"word_length": F.lit(2.0) / F.sqrt(words), "symbol_rate": F.lit(1.0) / words,
             "duplicate_line_rate": F.lit(1.0) / F.greatest("_line_count", F.lit(1)), "repeat_rate": F.lit(4.0 * WINDOW) / words}
    within = F.lit(True)
    for name in MEASURES:
        rate, limits_of = F.col("_rates")[name], F.col("_limits")[name]
        within &= rate.between(limits_of["low"] - noise[name], limits_of["high"] + noise[name])
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    judged = measured.join(limits, same_group, "left").withColumn("kept", kept)
    return judged.drop("_lang", "_source", "_limits", "_rates", "_line_count")


def _limits(rates: DataFrame) -> DataFrame:
    """Lowest and highest accepted measure of each language and source."""
    groups = rates.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col("_rates")[name]).alias(name) for name in MEASURES))
    groups = saved(groups)
    languages = groups.groupBy(F.col("lang").alias("_of")).agg(
        *(F.kll_merge_agg_double(name).alias(f"{name}_all") for name in MEASURES))
    own = F.col("n") >= MIN_GROUP
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("_of")))
    return joined.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.struct(*(_fence(F.when(own, F.col(name)).otherwise(F.col(f"{name}_all")), name) for name in MEASURES)).alias("_limits"))


def _fence(sketch: Column, name: str) -> Column:
    low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
    high = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
    reach = F.lit(REACH) * (high - low)
    least = low - reach if name in LOW_SIDED else F.lit(0.0)
    most = F.when(high > low, high + reach).otherwise(F.kll_sketch_get_quantile_double(sketch, F.lit(UPPER)))
    return F.struct(least.alias("low"), most.alias("high")).alias(name)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_verdicts(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
