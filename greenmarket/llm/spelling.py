"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

Each word gets an end mark and is written in all its rotations.  A rotation that
starts after some letter ends with that letter, so words with another letter
there share everything but the last sign, and the word without the letter is the
shared part itself.  Sorting the rotations therefore puts all neighbours by one
edit side by side.  A group holds at most one word for each letter of the
alphabet, so no group is large, however frequent its words are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = "$"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """Doc_id and word for every run of Latin letters in the texts, with A-Z in lower case.

    Runs of fewer than ``min_length`` letters are left out, and a null text has none.
    """
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def neighbours(counts: DataFrame) -> DataFrame:
    """Word, n_near and best for each word of ``counts`` (word, n) that has a word one edit away.

    ``best`` is the neighbour (n, word) with the largest n, the first in
    code-point order among equals.
    """
    size = F.length("word")
    marked = F.concat("word", F.lit(_END))
    spots = F.sequence(F.lit(0), size)
    # From each spot on, the rotation of the whole word, and that of the word without the letter before the spot.
    whole = F.transform(spots, lambda i: F.struct(
        F.concat(F.substring(marked, i + 1, size + 1), F.substring("word", F.lit(1), i)).alias("rotation"),
        F.lit(True).alias("whole"), F.lit(False).alias("first")))
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        F.concat(F.substring(marked, i + 1, size + 1), F.substring("word", F.lit(1), i - 1)).alias("rotation"),
        F.lit(False).alias("whole"),
        # Leaving out any letter of "ee" gives the same word: the first one speaks for both.
        ((i == 1) | (F.substring("word", i, F.lit(1)) != F.substring("word", i - 1, F.lit(1)))).alias("first")))
    rotations = counts.select("word", "n", F.explode(F.concat(whole, cut)).alias("r")).select("r.*", "word", "n")
    groups = (rotations.groupBy("rotation")
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "whole", "first"))).alias("group"))
              .where(F.size("group") > 1).select("group", F.explode("group").alias("own")))
    near = F.filter("group", lambda x: (x["word"] != F.col("own.word")) & F.when(x["whole"], F.col("own.first"))
                    .when(F.col("own.whole"), x["first"]).otherwise(True))
    found = groups.select("own.word", near.alias("near")).where(F.size("near") > 0)
    best = F.min(F.struct(F.col("near")[0]["order"].alias("order"), F.col("near")[0]["word"].alias("word")))
    return (found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), best.alias("b"))
            .select("word", "n_near", F.struct((-F.col("b.order")).alias("n"), "b.word").alias("best")))


def variants(found: DataFrame, *, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Word, form, root, n, n_near and form_n for every word that occurs often enough.

    ``found`` holds one row for each occurrence in a column ``word``; null words
    are left out, and further columns are ignored.  n counts the occurrences.
    A word's form is its most frequent neighbour if that is at least ``ratio``
    times as frequent, else null; its root is where forms lead to in the end.
    """
    counts = (found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_count).checkpoint())
    near = neighbours(counts)
    known = (counts.join(near, "word", "left")
             .withColumn("form", F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")))
             .select("word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                     F.col("form.n").alias("form_n")).checkpoint())
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    # Each round doubles the steps taken; as frequencies grow along the way, there are few.
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = steps.join(onward, "root", "left")
        steps = further.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return (known.join(steps.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
