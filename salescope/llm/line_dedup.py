"""Removes passages of three or more lines that already stand earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line feed ends a line only if the next line shows something: blank lines stay with the line above.
LINE_END = r"\n(?=[^\n]*\S)"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 3


def _line_windows(lines: Column) -> Column:
    """Position and 128-bit key of every run of ``WINDOW`` consecutive lines."""

    def window(start: Column) -> Column:
        run = F.slice(lines, start + 1, WINDOW)
        return F.struct(start.alias("at"), F.xxhash64(run).alias("a"), F.xxhash64(F.lit(1), run).alias("b"))

    starts = F.when(F.size(lines) >= WINDOW, F.sequence(F.lit(0), F.size(lines) - WINDOW))
    return F.transform(starts, window)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drops every line that lies in a run of three lines found earlier in the corpus.

    Lines are compared without outer white space; blank lines belong to the line above them.
    Earlier means a smaller ``doc_id`` or, in one document, a smaller line number, so the first
    occurrence always stays. Overlapping runs merge: a repeated passage goes as a whole.

    Returns the other columns of ``docs``, the new ``text``, and ``n_lines`` and ``n_removed`` (they
    replace input columns of those names). A null text stays null with 0 lines, a text under three
    lines stays as it is, a text without new lines becomes empty. Null ids count as smallest. Rows
    equal in ``doc_id`` and ``text`` are one document given twice: both get the same result.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    doc_id, text, key = F.col("row.doc_id"), F.col("row.text"), F.xxhash64("row.text")
    lines = F.transform(F.split(text, LINE_END), lambda x: F.xxhash64(F.trim(x, F.lit(WHITE_SPACE))))
    hashed = rows.select(doc_id.alias("doc"), key.alias("key"), lines.alias("lines"))
    windows = hashed.select("doc", "key", F.inline(_line_windows(F.col("lines"))))
    place = F.struct("doc", "key", "at")
    repeated = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    covered = (
        windows.join(repeated, ["a", "b"])
        .where(place > F.col("first"))
        .groupBy("doc", "key")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + WINDOW - 1)))).alias("covered"))
    )
    # Texts travel once, and are cut into lines again where they meet their repeated ones.
    met = rows.join(covered, doc_id.eqNullSafe(F.col("doc")) & (key == F.col("key")), "left")
    met = met.withColumn("lines", F.split(text, LINE_END))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    rest = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    new = {
        "text": F.when(F.col("covered").isNull(), text).otherwise(rest),
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size("lines")),
        "n_removed": F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")),
    }
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in new]
    return met.select(*others, *[value.alias(name) for name, value in new.items()])
