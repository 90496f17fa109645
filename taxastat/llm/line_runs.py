"""Delete runs of lines that already occurred earlier.

Lines are hashed, and winnowing keeps the smallest hash of every window of ``run``
consecutive lines as a fingerprint. A run of that many lines that occurs twice has the
same fingerprint at the same place both times, so lines that aren't fingerprints are
never shuffled. Places with equal fingerprints are joined, and each match is extended
line by line to both sides for as long as the longer piece occurs elsewhere too. Pieces
that reach ``run`` lines are repeated, and where they overlap they form longer runs. The
first occurrence stays, later ones are deleted.

A long line is a passage by itself: it is a fingerprint that needs no extension, so it
also goes where its neighbours differ or where it has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.session import cut_lineage

#: Shortest run, in lines, that counts as repeated.
RUN = 2
#: A line with so many words, or characters where words aren't spaced, is a run by itself.
LONG_WORDS = 20
LONG_CHARS = 200


def fingerprints(documents: DataFrame, run: int) -> DataFrame:
    """(doc_id, needed, lines, before, after): one row per fingerprint.

    ``lines`` holds the fingerprint's own line, ``before`` and ``after`` its up to
    ``run - 1`` neighbours on each side, and ``needed`` is the number of lines that a match
    must reach: ``run``, or 1 for a long line. Blank lines don't count, and neither does
    white space at the ends of a line.
    """
    split = F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(
        F.btrim(line, F.lit(" \t\r\x0b\x0c")).alias("line"), at.alias("at")))
    long = lambda line: (F.length(line) >= LONG_CHARS) | (F.size(F.split(line, r"\s+")) >= LONG_WORDS)
    hashed = F.transform(F.filter(split, lambda s: s["line"] != ""), lambda s, i: F.struct(
        F.xxhash64(s["line"]).alias("hash"), i.alias("i"), s["at"].alias("at"), long(s["line"]).alias("long")))
    size = F.size("hashed")
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), size - run + 1)), lambda s: s + run - 1 <= size)
    minima = F.array_distinct(F.transform(starts, lambda s: F.array_min(F.slice("hashed", s, run))))
    none = F.slice("hashed", 1, 0)
    marks = F.transform(minima, lambda m: F.struct(
        F.lit(run).alias("needed"), F.array(m).alias("lines"),
        F.slice("hashed", F.greatest(F.lit(1), m["i"] + 2 - run), F.least(m["i"], F.lit(run - 1))).alias("before"),
        F.slice("hashed", m["i"] + 2, F.lit(run - 1)).alias("after")))
    alone = F.transform(F.filter("hashed", lambda s: s["long"]), lambda s: F.struct(
        F.lit(1).alias("needed"), F.array(s).alias("lines"), none.alias("before"), none.alias("after")))
    listed = documents.select("doc_id", hashed.alias("hashed"))
    return listed.select("doc_id", F.inline(F.concat(marks, alone) if run > 1 else marks))


def extended(pieces: DataFrame) -> DataFrame:
    """Each piece with one more line, to the right and to the left.

    The fingerprint stays the first smallest hash of its piece, and a piece that grew to
    the left no longer grows to the right: so each piece arises once.
    """
    mark = F.array_min("lines.hash")
    right = F.when((F.col("lines")[0]["hash"] == mark) & (F.get("after", F.lit(0))["hash"] >= mark), F.struct(
        F.concat("lines", F.slice("after", 1, 1)).alias("lines"), F.col("before"),
        F.slice("after", 2, F.greatest(F.lit(0), F.size("after") - 1)).alias("after")))
    last = F.try_element_at("before", F.lit(-1))
    left = F.when(last["hash"] > mark, F.struct(
        F.concat(F.array(last), "lines").alias("lines"),
        F.slice("before", 1, F.greatest(F.lit(0), F.size("before") - 1)).alias("before"), F.col("after")))
    return pieces.select("doc_id", "needed", F.inline(F.array_compact(F.array(right, left))))


def repeated(pieces: DataFrame) -> DataFrame:
    """The pieces that stand at more than one place, with the first place of each."""
    keyed = pieces.withColumn("hash", F.xxhash64("lines.hash"))
    place = F.struct("doc_id", F.col("lines")[0]["at"].alias("start"), F.element_at("lines", -1)["at"].alias("end"))
    places = keyed.groupBy("needed", "hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    return keyed.join(places.where("first <> last").drop("last"), ["needed", "hash"]).drop("hash")


def repeated_lines(documents: DataFrame, run: int = RUN) -> DataFrame:
    """(doc_id, gone): the line numbers to delete, for documents that have any."""
    matches = cut_lineage(repeated(fingerprints(documents, run)))
    whole = [matches.where("needed = 1")]
    for _ in range(run - 1):
        matches = cut_lineage(repeated(extended(matches.where("needed > 1"))))
    later = reduce(DataFrame.unionByName, [*whole, matches] if run > 1 else whole).where(
        (F.col("first.doc_id") < F.col("doc_id")) | (F.col("first.end") < F.col("lines")[0]["at"]))
    return later.select("doc_id", F.explode("lines.at").alias("line")).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))


def remove_repeated_lines(documents: DataFrame, run: int = RUN) -> DataFrame:
    """The documents, all columns and rows, without long lines and runs of ``run`` or more lines seen earlier.

    Earlier means a smaller doc_id, or further up in the same text without overlap.
    Blank lines neither count nor go. Texts without repeats stay as they are,
    null and empty ones included. Rows that share a doc_id are treated alike.
    """
    gone = repeated_lines(documents, run).toDF("gone_id", "gone_lines")
    columns = documents.columns
    kept = F.filter(F.split("text", "\n", -1), lambda line, at: ~F.array_contains("gone_lines", at))
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return documents.join(gone, F.col("doc_id") == F.col("gone_id"), "left").withColumn("text", text).select(columns)
