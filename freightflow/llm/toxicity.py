"""Finding toxic documents with a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the words
of a document and the probabilities of the categories before its own.  For
training, these probabilities come from models that did not see the document
(out-of-fold), so a later model learns how far to trust them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightflow.session import materialize

#: Lengths of the word beginnings that count as features besides whole words,
#: so that an unseen inflection of a known word is recognised.
BEGINNINGS = (4, 5)


def word_features(text: Column) -> Column:
    """Distinct lower-cased words of a whole text and their beginnings."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)))
    return F.concat(words, *(_beginnings(words, n) for n in BEGINNINGS))


def _beginnings(words: Column, n: int) -> Column:
    longer = F.filter(words, lambda word: F.length(word) > n)
    return F.array_distinct(F.transform(longer, lambda word: F.concat(F.substring(word, 1, n), F.lit("*"))))


#: Standard deviations from chance that make a feature worth learning.
TELLING = 4.0


def telling_features(labelled: DataFrame, categories: list[str], size: int) -> list[str]:
    """The features that separate the categories best.

    ``labelled`` has ``features`` and a 0/1 column per category.  A feature's
    weight is how much more or less often than by chance it goes with a
    category, in standard deviations, with one document added to the variance
    so that a few chance finds do not count.
    """
    n = labelled.agg(F.count("*").alias("n"), *(F.avg(c).alias(c) for c in categories)).first()
    counts = (
        labelled.select(F.explode("features").alias("feature"), *categories)
        .groupBy("feature")
        .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories))
    )
    weights = [
        F.abs(F.col(c) - F.col("n") * n[c]) / F.sqrt(1 + F.col("n") * n[c] * (1 - n[c]))
        for c in categories
    ]
    weighed = counts.withColumn("weight", F.greatest(F.lit(0.0), *weights))
    best = weighed.where(F.col("weight") >= TELLING).orderBy(F.desc("weight"), "feature").limit(size)
    return [r["feature"] for r in best.collect()]


class ToxicityChain:
    """Fitted models by category, in the order of the chain.

    A category whose labels taught nothing has no model and always scores 0.
    """

    def __init__(
        self, categories: list[str], vocabulary: list[str], models: list[tuple[str, LogisticRegressionModel | None]]
    ) -> None:
        self.categories = categories
        self.vocabulary = vocabulary
        self.models = models

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and a probability per category for every whole document.

        A null or empty text is scored like one without telling words.  Repeated
        rows and rows without an id are scored like any others, and an empty
        table gives an empty result.
        """
        if not self.models:
            return docs.select("doc_id", *(F.lit(0.0).alias(c) for c in self.categories))
        scored = _vectors(docs.select("doc_id", word_features(F.col("text")).alias("features")), self.vocabulary)
        earlier: list[str] = []
        for category, model in self.models:
            scored = _scored(_with_earlier(scored, earlier), model, category)
            earlier.append(category)
        return scored.select("doc_id", *earlier)


def _vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="features", outputCol="words", binary=True
    )
    return vectorizer.transform(docs).drop("features")


def _with_earlier(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["words", *earlier], outputCol="input").transform(rows)


def _scored(rows: DataFrame, model: LogisticRegressionModel | None, category: str) -> DataFrame:
    if model is None:
        return rows.drop("input", "weight").withColumn(category, F.lit(0.0))
    scored = model.transform(rows)
    kept = [c for c in rows.columns if c not in ("input", "weight")]
    return scored.select(*kept, vector_to_array("probability")[1].alias(category))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    max_rows: int = 20_000,
    vocabulary_size: int = 1_024,
    folds: int = 3,
    seed: int = 11,
) -> ToxicityChain:
    """Fit the chain on labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category.  At most about
    ``max_rows`` labelled documents are used, chosen by a hash of their id; the
    bound keeps training the same size whatever the corpus.  Rows with a null
    label are left out.  Nothing is held against a document without evidence:
    the probability of a category is 0 if its labels are all of one kind, and
    every probability is 0 if no word tells the labelled documents apart.
    """
    labels = labels.select("doc_id", *categories).dropna()
    total = labels.count()
    chosen = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000))
    labels = labels.where(chosen < 1_000_000 * min(1.0, max_rows / max(total, 1)))
    labelled = materialize(
        docs.select("doc_id", "text")
        .join(labels, "doc_id")
        .select("doc_id", word_features(F.col("text")).alias("features"), *categories)
    )
    vocabulary = telling_features(labelled, categories, vocabulary_size) if not labelled.isEmpty() else []
    if not vocabulary:
        return ToxicityChain(categories, [], [])
    fold = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(folds))
    rows = materialize(
        _vectors(labelled, vocabulary)
        .withColumnsRenamed({c: f"is_{c}" for c in categories})
        .withColumn("fold", fold)
        .coalesce(4)
    )
    models: list[tuple[str, LogisticRegressionModel | None]] = []
    for i, category in enumerate(categories):
        learner = LogisticRegression(
            featuresCol="input",
            labelCol=f"is_{category}",
            weightCol="weight",
            regParam=1e-4,
            maxIter=40,
            standardization=False,
        )
        share = rows.agg(F.avg(f"is_{category}")).first()[0]
        if share in (0, 1):
            models.append((category, None))
            rows = rows.withColumn(category, F.lit(0.0))
            continue
        # Both kinds weigh the same, however rare one of them is.
        weight = F.when(F.col(f"is_{category}") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
        inputs = _with_earlier(rows, [c for c, _ in models]).withColumn("weight", weight)
        models.append((category, learner.fit(inputs)))
        if i + 1 < len(categories):
            unseen = [
                _scored(inputs.where(F.col("fold") == k), learner.fit(inputs.where(F.col("fold") != k)), category)
                for k in range(folds)
            ]
            rows = unseen[0]
            for part in unseen[1:]:
                rows = rows.unionByName(part)
            rows = materialize(rows.coalesce(4))
    return ToxicityChain(categories, vocabulary, models)
