"""Fuzzy removal of lines that repeat across or within documents.

Lines are normalised (lower case, ASCII punctuation dropped); equal wording is a
repeat at any length. For the fuzzy comparison every line is marked by its first
few words in one fixed pseudo-random order of all words, and lines that share most
marks meet. A changed word displaces at most one mark of either line, so lines
that differ in up to ``MARKS - TOGETHER`` words always meet, and most that differ
in more. Those that meet are compared by edit distance. One occurrence of each
connected group stays: the first by document id and line number.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.components import connected_components
from supplyspark.llm.expressions import let
from supplyspark.llm.storage import table, written

#: Lines with fewer words (headings, list items, table cells) repeat only if equal.
MIN_WORDS = 8
#: Edits allowed as a share of the longer line.
MAX_EDITS = 0.1
#: What separates words in lower-case text: ASCII characters other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks of a line, and how many of them two lines must share to meet.
MARKS, TOGETHER = 6, 4
#: Shorter words, which most lines have, become marks only where longer ones run out.
TELLING_LENGTH = 5


def line_words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), BREAKS), "")


def _marks(words: Column) -> Column:
    """The first distinct words in the order of all words, as codes; negative codes fill up what is missing.

    The last of the ``MARKS`` is left out, since :func:`_lists` needs only those before it.
    """
    codes = F.transform(words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 34).cast("int").bitwiseOR(
        F.when(F.length(word) < TELLING_LENGTH, F.lit(1 << 30)).otherwise(F.lit(0))))
    fill = F.array(*(F.lit(-1 - i) for i in range(MARKS - 1)))
    return F.slice(F.concat(F.slice(F.sort_array(F.array_distinct(codes)), 1, MARKS - 1), fill), 1, MARKS - 1)


def _marked_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``line_no`` and ``of``: ``line_id`` (equal for equal wording, null without a word) and ``marks`` (null for short lines)."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", let(line_words(F.col("line")), lambda words: F.struct(
        F.when(F.size(words) > 0, F.xxhash64(words)).alias("line_id"),
        F.when(F.size(words) >= min_words, _marks(words)).alias("marks"))).alias("of"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, max_edits: float = MAX_EDITS) -> DataFrame:
    """``doc_id``, ``line_no`` and ``group`` of every line that repeats an earlier one, exactly or nearly."""
    docs = docs.select("doc_id", "text")
    # Filtered only after it is written, or the filter would work out every line's words a second time.
    lines = written(_marked_lines(docs, min_words)).select("doc_id", "line_no", "of.*").where("line_id is not null")
    distinct = written(lines.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.any_value("marks").alias("marks"), F.count("*").alias("n")))
    groups = written(connected_components(_similar_lines(docs, distinct, max_edits), "head_id", "line_id"))
    # Most lines stand alone. Only the others are brought together with their places in the documents.
    grouped = written(distinct.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left").where(
        "component is not null or n > 1").select("line_id", "first", F.coalesce("component", "line_id").alias("group")))
    stays = grouped.groupBy("group").agg(F.min("first").alias("stays"))
    placed = written(grouped.join(stays, "group").select("line_id", "group", "stays"))
    return lines.join(placed, "line_id").where(F.struct("doc_id", "line_no") != F.col("stays")).select("doc_id", "line_no", "group")


def _similar_lines(docs: DataFrame, distinct: DataFrame, max_edits: float) -> DataFrame:
    """Links between distinct lines that share ``TOGETHER`` marks and are within ``max_edits``.

    Lines that share the same marks form a list, and all of a list are compared with
    one of them, its head. Those unlike the head form new, shorter lists by one more
    word that they share, each list drawing its words in an order of its own. So a
    line meets one head per list and pass, however many lines hold the same passage.
    Two lines can miss each other if one of them is like a head that the other is unlike.
    """
    waiting = written(_with_heads(_lists(distinct)))
    wanted = distinct.join(_met_lines(waiting), "line_id", "left_semi")
    wanted = written(wanted.select("line_id", "first.*").groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "line_id")).alias("wanted")))
    said = docs.join(wanted, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("at"))
    said = written(said.select("at.line_id", F.array_join(line_words(F.get("lines", F.col("at.line_no"))), " ").alias("said"))
                 .dropDuplicates(["line_id"]))
    edits = F.floor(F.lit(max_edits) * F.greatest(F.length("said"), F.length("head_said"))).cast("int")

    # Pairs take few bytes and much time, so they are dealt out by number and not by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = None
    while not waiting.isEmpty():
        met = waiting.repartition(tasks, "head_id", "line_id").groupBy("head_id", "line_id").agg(F.collect_set("shared").alias("lists"))
        heads = said.select(F.col("line_id").alias("head_id"), F.col("said").alias("head_said"))
        judged = written(met.join(said, "line_id").join(heads, "head_id").withColumn("edits", edits).select(
            "head_id", "line_id", let(_within_edits(), lambda alike: F.struct(
                alike.alias("alike"), F.when(~alike, _next_lists()).alias("lists"))).alias("found")))
        found = judged.where("found.alike").select("head_id", "line_id")
        links = found if links is None else links.union(found)
        waiting = written(_with_heads(judged.select("line_id", F.explode("found.lists").alias("shared"))))
        # Each pass has fewer lines than the one before, and moves the wording of those alone.
        said = written(said.join(_met_lines(waiting), "line_id", "left_semi"))
    return distinct.select(F.col("line_id").alias("head_id"), "line_id").limit(0) if links is None else links


def _met_lines(waiting: DataFrame) -> DataFrame:
    """``line_id`` of all lines that wait to be compared, heads included, written so that Spark knows how few they are."""
    return written(waiting.select("line_id").union(waiting.select("head_id")).distinct())


def _next_lists() -> Column:
    """For each of ``lists``, the shorter list that a line unlike its head goes to, by one more of its words."""
    def word(shared: Column) -> Column:
        return F.array_min(F.transform(F.split("said", " "), lambda word: F.xxhash64(word, shared)))
    return F.transform("lists", lambda shared: F.xxhash64(shared, word(shared)))


def _lists(distinct: DataFrame) -> DataFrame:
    """``line_id`` and ``shared`` for each list that a line stands in.

    Of the marks that two lines share, only the greatest can be the last mark of
    either. So lines that share ``TOGETHER`` marks share one less among all but their
    last ones, and sets of that many are enough for them to meet.
    """
    # A line's own marks come before the codes that fill up, so a set that starts with one of those has no word.
    keys = F.array(*(F.when(F.col("marks")[at[0]] >= 0, F.xxhash64(*(F.col("marks")[i] for i in at)))
                     for at in combinations(range(MARKS - 1), TOGETHER - 1)))
    return distinct.where("marks is not null").select("line_id", F.explode(keys).alias("shared")).where("shared is not null")


def _with_heads(lists: DataFrame) -> DataFrame:
    """Every line of each list but its head, with ``head_id``, the lowest ``line_id``.

    Most lists hold one line. The names of the others are found and written first, so that
    Spark knows how few they are and need not shuffle all lists again to find their lines.
    """
    longer = written(lists.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared"))
    members = written(lists.join(longer, "shared"))
    heads = members.groupBy("shared").agg(F.min("line_id").alias("head_id"))
    return members.join(heads, "shared").where("line_id != head_id")


def _within_edits() -> Column:
    """Whether ``said`` and ``head_said`` are at most ``edits`` apart.

    The edits of words at the same place add up to the distance or more. Where they
    are few enough, the distance itself, whose cost is the product of the lengths,
    need not be worked out.
    """
    in_place = F.zip_with(F.split("said", " "), F.split("head_said", " "),
                          lambda a, b: F.when(a == b, 0).otherwise(F.levenshtein(a, b)))
    most = F.aggregate(in_place, F.lit(0), lambda total, edits: total + edits)
    return F.when(most <= F.col("edits"), True).otherwise(F.expr("levenshtein(said, head_said, edits) >= 0"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, max_edits: float = MAX_EDITS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``lines_removed``.

    Needs ``doc_id`` and ``text``; other columns pass through, but for one named
    ``lines_removed``, which is replaced. Null and empty texts stay as they are,
    and so do lines without a word. Lines of under ``min_words`` words go only if
    an earlier line has the same wording. Rows without a doc_id are not searched.
    Repeated rows of one document are cut alike.
    """
    named = docs.where("doc_id is not null")
    removed = written(repeated_lines(named, min_words, max_edits).groupBy("doc_id").agg(F.collect_set("line_no").alias("_removed")))

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
        return F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")

    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), left))
    return (
        docs.drop("lines_removed").join(removed, "doc_id", "left")
        .withColumns({"text": text, "lines_removed": F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed"))}).drop("_removed")
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return without_repeated_lines(table(spark, source_dir, "documents"))
