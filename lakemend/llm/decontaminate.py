"""Finding and removing benchmark passages in training documents, with Spark's own expressions only.

Benchmark items are cut into windows of consecutive words, and the hashes of short word runs inside
them form a broadcast hash table. Documents are scanned at regular steps, small enough that every
occurrence of a window holds one run that starts at a step. A run that is found counts once the whole
window around it has been compared word by word. Documents can then lose the words that were hit, or go.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: digits, letters and everything beyond ASCII. Listing what belongs to it is far faster in Java than what does not.
_LETTERS = r"0-9A-Za-z\x80-\x{10FFFF}"
WORD = f"[{_LETTERS}]+"
#: Words of the runs that are looked up.
RUN = 5
#: Rows of the hash table up to which it is broadcast, at about 200 bytes each.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z lower-cased; null has none."""
    # Folding a text of ASCII letters as a whole is faster than letter by letter.
    plain = F.octet_length(text) == F.length(text)
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(F.coalesce(folded, F.lit("")), F.lit(WORD), F.lit(0))


def benchmark_windows(items: DataFrame, width: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of ``width`` consecutive item words (``window``), with the ids of their items (``items``).

    An item of fewer words is one window, and one without words has none. Rows that share an id are one
    item. A window of rows without an id still marks documents, but adds no item.
    """
    listed = items.select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    cut = listed.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.lit(width)))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item").alias("items"))


def _run_code(of: Column | str, at: Column, length: int) -> Column:
    """Hash of the run that starts at ``at`` (from 0) in a window of ``length`` words."""
    return F.xxhash64(F.lit(length), F.slice(of, at + 1, F.lit(min(RUN, length))))


def _runs_at_steps(length: int, step: int) -> Column:
    """Place and hash of every run of ``words`` at a multiple of ``step``."""
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
    return F.transform(places, lambda p: F.struct(p.alias("place"), _run_code("words", p, length).alias("code")))


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per document: ``id_col``, ``text_code`` (a hash of its text), ``n_words``, ``hit_words`` and ``hit_items``.

    ``hit_words`` holds the places (from 0) of all words inside an occurrence of a benchmark window, and
    ``hit_items`` the ids of the items with such windows; both are sorted, and empty for clean documents.
    A null or empty text has no words. Repeated rows each give a row, also if one id has several texts.
    """
    windows = benchmark_windows(items, width, item_col).withColumn("n", F.size("window"))
    known = windows.groupBy("n").count().collect()  # at most ``width`` rows
    # In a window of n words, a run of r words can start at n - r + 1 places, and one of them is a step.
    steps = {r["n"]: r["n"] - min(RUN, r["n"]) + 1 for r in known}
    offsets = F.sequence(F.lit(0), F.greatest(F.col("n") - RUN, F.lit(0)))
    table = windows.select("window", "n", "items", F.explode(offsets).alias("offset"))
    code = F.lit(None).cast("long")
    for n in steps:
        code = F.when(F.col("n") == n, _run_code("window", F.col("offset"), n)).otherwise(code)
    table = table.select(code.alias("code"), "window", "n", "items", "offset")
    if sum(r["count"] * steps[r["n"]] for r in known) <= BROADCAST_ROWS:
        table = F.broadcast(table)

    text = F.col(text_col)
    split = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_code"), words(text).alias("words"))
    # Every document also has one row without a code, which keeps it in the result if nothing is found.
    runs = [F.array(F.struct(F.lit(-1).alias("place"), F.lit(None).cast("long").alias("code")))]
    runs += [_runs_at_steps(n, step) for n, step in steps.items()]
    placed = split.select("id", "text_code", F.size("words").cast("long").alias("n_words"), "words", F.inline(F.concat(*runs)))
    start = F.col("place") - F.col("offset")
    same = (placed["code"] == table["code"]) & (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n")) == F.col("window"))
    hits = placed.join(table, same, "left").where((F.col("place") < 0) | F.col("window").isNotNull())
    found = hits.groupBy("id", "text_code", "n_words").agg(
        F.count(F.when(F.col("place") < 0, 1)).alias("copies"),
        F.collect_set(F.when(F.col("place") >= 0, F.struct(start.alias("start"), "n"))).alias("spans"),
        F.collect_set("items").alias("items"),
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
    rows = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select(
        F.col("id").alias(id_col), "text_code", "n_words",
        F.array_sort(F.array_distinct(covered)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("hit_items"),
    )


def remove_contamination(
    docs: DataFrame, items: DataFrame, whole_from: float = 0.5, width: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``docs`` without benchmark passages: all columns and rows as they were, but for the texts that were hit.

    A document goes if at least the share ``whole_from`` of its words was hit. Any other loses the words
    that were hit, each with the characters between it and the word before.
    """
    found = contamination(docs, items, width, id_col, text_col, item_col).where(F.size("hit_words") > 0)
    hit = found.select(F.col(id_col).alias("hit_id"), F.col("text_code").alias("hit_text"), "n_words", "hit_words").distinct()
    # The documents travel as one struct, so that no column of theirs can clash with those of the search.
    whole = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc")[text_col]
    joined = whole.join(hit, F.col("doc")[id_col].eqNullSafe(F.col("hit_id")) & (F.xxhash64(text) == F.col("hit_text")), "left")
    kept = joined.where(F.col("n_words").isNull() | (F.size("hit_words") < whole_from * F.col("n_words")))
    pieces = F.regexp_extract_all(text, F.lit(f"[^{_LETTERS}]*[{_LETTERS}]+|[^{_LETTERS}]+$"), F.lit(0))
    places = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.col("hit_words"))
    cleaned = F.array_join(F.transform(places, lambda i: F.get(pieces, i)), "")
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != text_col]
    new_text = F.when(F.col("n_words").isNull(), text).otherwise(cleaned).alias(text_col)
    return kept.select(*columns, new_text).select(docs.columns)
