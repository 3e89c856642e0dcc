"""Benchmark text inside training documents, found by exact word windows.

Benchmark items are cut into windows of ten words, kept in a hash table that
every task holds. Each document is scanned once: the hash of the window at every
word is looked up, and hits are verified word by word. Only hits, and one row
per document, are shuffled.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfleet.llm.tables import BROADCAST_ROWS, drop_rows, read_corpus
from gridfleet.session import cut_lineage

WINDOW = 10

#: ASCII characters that are neither digits nor letters; they separate words.
_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words as an array: runs of digits, ASCII letters (lower-cased) and all non-ASCII characters."""
    plain = F.trim(F.translate(text, _UPPER + _SEPARATORS, _LOWER + " " * len(_SEPARATORS)))
    return F.when(plain != "", F.split(plain, " +")).otherwise(F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Distinct windows (hash, window, items) of the benchmark, ``items`` being the ids that have it.

    An item with fewer than ``size`` words is one window; without words it has none.
    """
    words = benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (words.where(F.size("w") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("window").alias("hash"), "window", "items"))


def _second_hash(window: Column) -> Column:
    return F.xxhash64(F.lit("second"), window)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_words, n_hit, items, spans).

    A word is hit if any occurrence of a benchmark window covers it. ``items``
    lists the benchmark ids that occur, ``spans`` the maximal runs of hit words as
    (first, last), counted from 0. Null and wordless texts have no words and no
    hits. Rows that repeat both id and text give one row.
    """
    windows = cut_lineage(benchmark_windows(benchmark, size, text_col="text"))
    lengths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect())  # at most `size`
    table = windows.toDF("hash", "window", "items")
    small = table.count() <= BROADCAST_ROWS

    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
        words_of(F.coalesce(F.col(text_col), F.lit(""))).alias("w"))
    scan = texts.select("*", F.size("w").alias("n_words"), F.posexplode_outer("w").alias("at", "word"))
    found = None
    for n in lengths or [size]:
        window = F.slice("w", F.col("at") + 1, n)
        if small:
            looked_up = scan.withColumn("key", F.when(F.col("at") + n <= F.col("n_words"), F.xxhash64(window))).join(
                F.broadcast(table), (F.col("key") == F.col("hash")) & (window == F.col("window")), "left")
        else:
            sized = table.where(F.size("window") == n)  # the last slices of a text are shorter, and fit none of these
            looked_up = (scan.select("doc_id", "text_key", "n_words", "at", F.xxhash64(window).alias("key"),
                                     _second_hash(window).alias("check"))
                         .join(sized.select("hash", "items", _second_hash(F.col("window")).alias("same")),
                               F.expr("key = hash and check = same"), "left"))
        # The row of the first word stays without a hit too, to carry the document through.
        hits = (looked_up
                .where("hash is not null or coalesce(at, 0) = 0")
                .select("doc_id", "text_key", "n_words", "items",
                        F.when(F.col("hash").isNotNull(), F.col("at")).alias("first"),
                        (F.col("at") + n - 1).alias("last")))
        found = hits if found is None else found.unionByName(hits)

    doc = ["doc_id", "text_key", "n_words"]
    # Merge overlapping and adjacent windows: a run starts where no earlier window reaches.
    before = Window.partitionBy(*doc).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*doc).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("first").isNotNull(), F.col("last"))).over(before)
    runs = (found.distinct().withColumn("new", F.when(F.col("first") > F.coalesce(reach, F.lit(-2)) + 1, 1))
            .withColumn("run", F.count("new").over(upto))
            .groupBy(*doc, "run").agg(F.min("first").alias("first"),
                                      F.max(F.when(F.col("first").isNotNull(), F.col("last"))).alias("last"),
                                      F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    span = F.when(F.col("first").isNotNull(), F.struct("first", "last"))
    return runs.groupBy(*doc).agg(
        F.coalesce(F.sum(F.col("last") - F.col("first") + 1), F.lit(0)).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_sort(F.collect_list(span)).alias("spans"),
    ).drop("text_key").withColumn("n_words", F.greatest("n_words", F.lit(0)).cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold benchmark text; columns unchanged."""
    hit = find_benchmark_text(docs, benchmark, size, id_col, text_col).where("n_hit > 0")
    return drop_rows(docs, cut_lineage(hit.select("doc_id").distinct()), id_col)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_text(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
