"""Find secrets in texts and sort out false findings with a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import explode_grams, split_words

#: What a secret is written in; a candidate has at least 16 of these and a digit.
CANDIDATE = r"[A-Za-z0-9_+/=\-]{16,}"
#: From the end of one run of such characters to the end of the next.
UP_TO_CANDIDATE = f"(?s).*?{CANDIDATE}"
#: Words that stand before secrets.
NAMES = ["token", "key", "secret", "password", "passwd", "auth", "credential", "bearer"]
#: Words that identifiers, paths and placeholders are made of.
DICTIONARY = ["test", "example", "sample", "user", "name", "file", "data", "image", "index", "page",
              "http", "www", "com", "html", "config", "version", "release", "build", "commit",
              "hash", "uuid", "mail", "node", "item", "value", "default", "class", "function"]
#: Parts of paths that hold examples rather than live settings.
EXAMPLE_PATHS = "test|example|sample|doc|fixture"
FEATURES = ["length", "digit_share", "upper_share", "distinct_share", "transitions", "hex_only",
            "dictionary_cover", "example_path", "named", "assigned", "quoted", "next_is_word"]


def find_candidates(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """One row per candidate in the whole texts, with its features.

    Keeps the other columns of ``docs`` and adds ``word_at`` (number of the word
    from 0), ``candidate`` and the features.  A word without blanks, such as
    minified JSON or a URL, can hold many.  A name that is joined to its value by
    ``=`` is not part of the candidate.  ``path`` names a column with the text's
    path.  NULL and empty texts have no candidates.
    """
    kept = [f"`{c}`" for c in docs.columns if c not in (text, *FEATURES, "word_at", "candidate")]
    words = docs.select(F.struct(*kept).alias("record"), split_words(F.col(text)).alias("words"),
                        (F.col(path) if path else F.lit(None).cast("string")).alias("path"))
    word = F.get("words", F.col("at"))
    long_words = (explode_grams(words, "words", 1).where(F.length(word) >= 16)
                  .withColumn("parts", F.regexp_extract_all(word, F.lit(UP_TO_CANDIDATE), F.lit(0)))
                  .withColumnRenamed("at", "word_at"))
    part = F.get("parts", F.col("at"))
    found = (explode_grams(long_words, "parts", 1)
             .withColumn("run", F.regexp_extract(part, CANDIDATE, 0))
             .where(F.col("run").rlike("[0-9]"))
             .withColumn("own_name", F.regexp_extract("run", "^.*=(?=[^=])", 0))
             .withColumn("candidate", F.expr("substring(run, length(own_name) + 1)"))
             .withColumn("lead", F.concat(F.left(part, F.length(part) - F.length("run")),
                                          "own_name")))
    return found.select("record.*", "word_at", "candidate", *_features())


def _features() -> list[Column]:
    c, n, at = F.col("candidate"), F.length("candidate"), F.col("word_at")

    def count(pattern: str) -> Column:
        return F.regexp_count(c, F.lit(pattern))

    # what stands before it in the same item of a list, object or URL
    item = F.regexp_extract("lead", r"[^,;&{]*$", 0)
    first = F.col("at") == 0
    # a long name is a run of its own
    long_name = F.regexp_extract(F.get("parts", F.col("at") - 1), CANDIDATE + "$", 0)
    before = F.lower(F.concat_ws(
        " ", *(F.when(first & (at >= i), F.get("words", at - i)) for i in (3, 2, 1)),
        F.when(~first & item.rlike("[=:]") & ~item.rlike(r"\p{L}"), long_name), item))
    covered = n - F.length(F.regexp_replace(F.lower(c), "|".join(DICTIONARY), ""))
    values = {
        "length": n,
        "digit_share": count("[0-9]") / n,
        "upper_share": count("[A-Z]") / n,
        "distinct_share": F.size(F.array_distinct(F.split(c, ""))) / n,
        # changes between letters and digits
        "transitions": count("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]") / n,
        "hex_only": c.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "dictionary_cover": covered / n,
        "example_path": F.lower("path").rlike(EXAMPLE_PATHS),
        "named": before.rlike("|".join(NAMES)),
        "assigned": before.rlike("[=:]"),
        "quoted": F.col("lead").rlike("""["'`]"""),
        "next_is_word": F.get("words", at + 1).rlike(r"^\p{L}+[.,;]?$"),
    }
    return [F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in values.items()]


def train_filter(labelled: DataFrame, max_rows: int = 20_000, seed: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings (``label`` 1 for a real secret).

    At most ``max_rows`` findings are used, those with the smallest hash, so
    that the fit costs the same however many are labelled.
    """
    values = ["label", *FEATURES]
    sample = (labelled.select(*(F.col(c).cast("double").alias(c) for c in values), F.xxhash64(
        F.lit(seed), "candidate", "word_at").alias("draw")).where("label is not null")
        .orderBy("draw", *values).limit(max_rows))
    forest = RandomForestClassifier(featuresCol="features", numTrees=30, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
                    ).fit(sample)


def score_candidates(candidates: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace the features by ``score``, the forest's share for a real secret."""
    scored = model.transform(candidates)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop(
        *FEATURES, "features", "rawPrediction", "probability", "prediction")
