"""Finds secrets in texts: candidates by pattern, false positives removed by a random forest.

Candidates are issued keys, whatever is assigned to a secret's name, and
anything else that is long enough and has a digit.  The forest judges
each by its length, its changes between kinds of characters, the share covered
by dictionary words, whether it or its source looks like a path, and the words
beside it.  The dictionary is that of the documents: words they use often.  The
forest learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Authors and secretaries announce none.
ANNOUNCES = r"(token|secret(?!ar)|passw|pwd|api.?key|access.?key|credential|auth(?!or(?!i[sz]))|private)"
KEYS = r"(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abps]-[0-9A-Za-z-]{10,}|sk-[A-Za-z0-9]{20,}|AIza[0-9A-Za-z_-]{35})"
# Findings whose format alone settles them: issued keys and assignments to a secret's name, or addresses, numbers, dates and identifiers.
ISSUED = f"^{KEYS}$"
ASSIGNING = ANNOUNCES + r"[^\s:=]{0,100}[ \t]{0,30}[:=]{1,2}>?[ \t]{0,30}[\"']?"
ASSIGNED = ASSIGNING + "$"
HARMLESS = r"^([0-9.+-]+|[^@]+@[^@]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}T.*|(https?|www)\S*|[a-z0-9-]+(\.[a-z0-9-]+)*\.(com|org|net|html?|png|jpg))$"
# A plain word after a colon, with more words behind it, is prose.
PROSE = r"^[A-Za-z]?[a-z]+$"
# An assigned value reaches to its closing quote, or else to the next space.  The first condition only spares the search for a name.
_VALUE = (r"(?<=[:=>]|[:=>\s\"'][\s\"'])(?<=(?i:" + ASSIGNING + r"))(?:(?<=\")(?!\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+(?=\")"
          r"|(?<=')(?!')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?=')|(?![\s\"'=>])\S+?(?=[,;]?(?:\s|$)))")
_KEY = rf"(?<![A-Za-z0-9]){KEYS}(?![A-Za-z0-9_-])"
_SIGN = "[A-Za-z0-9+/_.@-]"
# Other long values end where an issued key begins, so that the key is judged by itself.
_LONG = rf"(?:(?<!{_SIGN})|\G)(?=[A-Za-z+/_.@-]*[0-9]|{KEYS})(?!{_SIGN}{{1,11}}?{_KEY}){_SIGN}{{12,}}?(?={_KEY}|(?!{_SIGN}))"
CANDIDATE = rf"(?:(?<![A-Za-z0-9])|\G)(?:{_VALUE}|{_KEY}|{_LONG})"
_SHAPE = ["size", "changes", "digits", "capitals", "distinct", "path", "announced", "assigned"]
FEATURES = [*_SHAPE, "covered"]


def candidates(docs: DataFrame) -> DataFrame:
    """Doc_id, value, before, after and the features of every candidate in the texts, all but ``covered``.

    before and after hold the text beside the value, up to 40 characters.
    A column ``source``, if there is one, is taken as the text's path.
    Null and empty texts have no candidates; repeated rows repeat theirs.
    """
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    values, between = _parts()
    found = F.arrays_zip(values.alias("value"), between.alias("before"), F.slice(between, 2, F.size(values) + 1).alias("after"))
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", source.alias("source"), F.inline(found).alias("value", "before", "after"))
    return (rows.where("value is not null").withColumn("before", F.right("before", F.lit(40))).withColumn("after", F.left("after", F.lit(40)))
            .select("doc_id", "value", "before", "after", *_features()))


def _parts() -> tuple[Column, Column]:
    """The candidates in a text, and the pieces of text before, between and after them."""
    return F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE, -1)


def _features() -> list[Column]:
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / size

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    path = value.rlike(r"[/@.]").cast("int") + F.coalesce(F.col("source").rlike("(?i)(test|example|fixture|docs?/)").cast("int"), F.lit(0))
    beside = F.lower(F.concat_ws(" ", "before", "after"))
    return [x.cast("double").alias(n) for n, x in zip(_SHAPE, [
        size, F.length(kinds) / size, share("[0-9]"), share("[A-Z]"), F.size(F.array_distinct(F.split(value, ""))) / size,
        path, beside.rlike(ANNOUNCES), F.col("before").rlike(r"[:=] ?[\"']?$")])]


def with_coverage(found: DataFrame, docs: DataFrame, min_uses: int = 20) -> DataFrame:
    """Add ``covered``: the share of each value that consists of words used ``min_uses`` times or more in the documents."""
    word = F.lit("[a-z]{4,}")
    used = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), word, F.lit(0))).alias("word")).groupBy("word").count()
    parts = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), word, F.lit(0))).alias("word"))
    known = (parts.join(used.where(F.col("count") >= min_uses), "word").groupBy(F.col("value").alias("of"))
             .agg(F.sum(F.length("word")).alias("letters")))
    share = F.coalesce(F.col("letters"), F.lit(0)) / F.length("value")
    return found.join(known, F.col("value") == F.col("of"), "left").select(*found.columns, share.alias("covered"))


def format_label() -> Column:
    """1 for a candidate whose format or assignment makes it a secret, 0 for a harmless format, else null.

    What is assigned to a secret's name is one even if it looks like an
    address or a number.
    """
    prose = F.col("value").rlike(PROSE) & F.col("before").rlike(r":[ \t]+$") & F.col("after").rlike("^ +[A-Za-z]")
    return (F.when(prose, 0).when(F.col("value").rlike(ISSUED) | F.lower("before").rlike(ASSIGNED), 1)
            .when(F.col("value").rlike(HARMLESS), 0).cast("double"))


def labelled_by_format(found: DataFrame) -> DataFrame:
    """The candidates whose format settles what they are, with label 1 (secret) or 0.

    Serves as labelled findings where no reviewed ones exist.
    """
    return found.withColumn("label", format_label()).where("label is not null")


def fit(labelled: DataFrame, *, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """Train the forest on findings with a label; None if they do not hold both labels."""
    if labelled.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="x"), forest]).fit(labelled)


def judged(found: DataFrame, model: PipelineModel | None, reviewed: bool, cutoff: float = 0.5) -> DataFrame:
    """Add score and secret to candidates.

    A forest that learned from reviewed findings judges all of them.  Without
    such findings the format settles what it can, and the forest the rest.  Where
    neither can tell, a candidate is no secret.
    """
    score = F.lit(None).cast("double") if model is None else vector_to_array("probability")[1]
    out = (found if model is None else model.transform(found)).withColumn("score", score)
    verdicts = [F.col("score") >= cutoff, format_label() == 1]
    return out.select("doc_id", "value", "before", "after", "score", F.coalesce(*(verdicts if reviewed else verdicts[::-1]), F.lit(False)).alias("secret"))


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of the documents with its score and verdict.

    ``labelled`` holds reviewed findings: the columns of :func:`with_coverage`
    and label.  Without it the findings settled by their format are used.
    """
    found = with_coverage(candidates(docs).checkpoint(), docs).checkpoint()
    return judged(found, fit(labelled_by_format(found) if labelled is None else labelled), labelled is not None)


def redacted(docs: DataFrame, labelled: DataFrame | None = None, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; rows and other columns stay as they are, whatever their names."""
    found = scan(docs, labelled).where("secret").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("value").alias("_secrets"))
    names = [{"text": "text", "doc_id": "doc_id"}.get(c, f"c{i}") for i, c in enumerate(docs.columns)]
    plain = docs.toDF(*names)
    values, between = _parts()
    kept = F.zip_with(between, values, lambda t, v: F.concat(t, F.when(v.isNull(), "").when(F.array_contains("_secrets", v), mark).otherwise(v)))
    suspect = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    hit = plain.where(suspect).join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    hit = hit.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))).select(*names)
    return plain.where(~suspect).unionAll(hit).toDF(*docs.columns)
