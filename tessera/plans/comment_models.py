"""Comment classifiers trained with MLlib on the library's TF-IDF features.

Features are the normalised TF-IDF weights of words and adjacent word pairs
(see :func:`tessera.plans.comments.comment_tfidf`), assembled into sparse
vectors with a vocabulary bounded by ``max_terms``.  Document frequencies come
from all comments (labels are not used), the model is fitted on labelled rows
outside the hold-out only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metrics import auc, best_f1_threshold, classification_scores
from tessera.operators.splits import holdout_split
from tessera.operators.vectors import drop_vector_temps, tfidf_vectorizer
from tessera.operators.text import pad_left
from tessera.plans.comments import (SEQUENCE_LENGTH, SEQUENTIAL_RULES, build_vocabulary, comments, kept_terms,
                                    rewrite_sequential, stratified_folds, term_frequencies, unigrams_and_pairs,
                                    with_clean_text, word_ids)
from tessera.session import cut_lineage, gathered
from tessera.sources.submissions import submitted

MIN_DF = 10
MAX_TERMS = 100_000


def logistic_l2(features: str, label: str, c: float, n_train: int, max_iter: int = 200) -> LogisticRegression:
    """Logistic regression minimising 0.5 * ||w||^2 + C * sum of log losses (intercept unpenalised).

    MLlib minimises mean loss + regParam / 2 * ||w||^2, so regParam = 1 / (C * n)
    gives the same optimum; features are used as given (no standardisation).
    """
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / (c * max(n_train, 1)),
                              elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-8)


@dataclass
class TextModel:
    """A fitted classifier, and all comments with their terms: (id, in_holdout, label, terms)."""

    data: DataFrame
    vectorizer: PipelineModel
    model: LogisticRegressionModel

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """``df`` with the probability that its ``terms`` are toxic."""
        scored = self.model.transform(drop_vector_temps(self.vectorizer.transform(df)))
        return scored.withColumn("__p", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction").withColumnRenamed("__p", out)


def tfidf_logistic_model(spark: SparkSession, data_dir: str, c: float = 0.5, holdout: float = 0.1) -> TextModel:
    """The logistic model on word and pair TF-IDF, fitted on labelled comments outside the hold-out."""
    docs = cut_lineage(comments(spark, data_dir).select("id", "target", unigrams_and_pairs(F.col("comment_text")).alias("terms")))
    vocab = cut_lineage(kept_terms(docs, term_frequencies(docs, "id", F.col("terms")), MIN_DF, MAX_TERMS))
    vectorizer = tfidf_vectorizer(vocab, "terms", max_terms=MAX_TERMS)
    lab = docs.where(F.col("target").isNotNull()).select("id")
    split = holdout_split(lab, "id", fraction=holdout).select("id", "in_holdout")
    data = cut_lineage(docs.join(split, "id", "left").select(
        "id", "in_holdout", F.when(F.col("target").isNotNull(), F.when(F.col("target") >= 0.5, 1.0).otherwise(0.0)).alias("label"), "terms"))
    train = cut_lineage(drop_vector_temps(vectorizer.transform(data.where(F.col("in_holdout") == F.lit(False)))).select("label", "features"))
    return TextModel(data, vectorizer, logistic_l2("features", "label", c, train.count()).fit(gathered(train)))


def tfidf_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, in_holdout, label, probability) for every comment; label and in_holdout null when unlabelled."""
    fitted = tfidf_logistic_model(spark, data_dir)
    return fitted.score(fitted.data).select("id", "in_holdout", F.col("label").cast("int").alias("label"), "probability")


def tfidf_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out and unlabelled comments scored by an L2 logistic model on word and pair TF-IDF."""
    return tfidf_logistic_scores(spark, data_dir).select("id", "in_holdout", "probability")


def holdout_report(scored: DataFrame) -> DataFrame:
    """Hold-out AUC and F1 (predict toxic when probability >= 0.5) of scored comments."""
    held = scored.where(F.col("in_holdout") == F.lit(True))
    a = auc(held, "label", "probability").select("positives", "negatives", "auc")
    f = classification_scores(held.withColumn("__pred", (F.col("probability") >= 0.5).cast("int")),
                              "label", "__pred")
    return a.crossJoin(f)


def tfidf_logistic_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy, precision, recall and F1 of the TF-IDF logistic model on its hold-out."""
    return holdout_report(tfidf_logistic_scores(spark, data_dir))


FOLDS = 5


def sequence_bags(seqs: DataFrame, vocab_size: int, out: str = "features") -> DataFrame:
    """Sparse counts of word ids in each 220-id sequence (padding 0 left out), computed JVM-side."""
    words = F.transform(F.filter("sequence", lambda i: i != 0), lambda i: i.cast("string"))
    counter = CountVectorizerModel.from_vocabulary([str(i) for i in range(1, vocab_size + 1)],
                                                   inputCol="__words", outputCol=out)
    return counter.transform(seqs.withColumn("__words", words)).drop("__words")


def threshold_fold_scores(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """(id, fold, label, probability): fold models' scores of their validation rows and of unlabelled rows.

    Text is rewritten, cleaned and encoded as id sequences; five folds are
    stratified by label; each fold's model is fitted on the other four folds.
    Unlabelled rows appear once per fold (fold = the model's fold).
    """
    df = comments(spark, data_dir)
    df = df.withColumn("comment_text", rewrite_sequential(F.col("comment_text"), SEQUENTIAL_RULES))
    df = with_clean_text(df)
    vocab = build_vocabulary(df)
    ids = word_ids(df, vocab)
    size = vocab.where("in_vocabulary").agg(F.max("word_id")).collect()[0][0] or 0
    seqs = ids.select("id", pad_left(F.col("ids"), SEQUENCE_LENGTH).alias("sequence"))
    lab = df.where(F.col("target").isNotNull()).select("id", F.when(F.col("target") >= 0.5, 1.0).otherwise(0.0)
                                                       .alias("label"))
    folds = stratified_folds(lab, "id", F.col("label"), k=FOLDS).select("id", "fold")
    data = sequence_bags(seqs, max(size, 1)).join(lab, "id", "left").join(folds, "id", "left")
    data = cut_lineage(data)
    parts = []
    for f in range(FOLDS):
        train = data.where(F.col("fold").isNotNull() & (F.col("fold") != f))
        model = logistic_l2("features", "label", c, train.count()).fit(gathered(train))
        target = data.where((F.col("fold") == f) | F.col("fold").isNull())
        parts.append(model.transform(target).select(
            "id", F.lit(f).alias("fold"), F.col("label").cast("int").alias("label"),
            vector_to_array("probability")[1].alias("probability")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_thresholds(scores: DataFrame) -> DataFrame:
    """(fold, threshold): each fold's best-F1 threshold on its own validation rows."""
    rows = []
    for f in range(FOLDS):
        val = scores.where((F.col("fold") == f) & F.col("label").isNotNull())
        rows.append(best_f1_threshold(val, "label", "probability").select(F.lit(f).alias("fold"), "threshold"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def comment_threshold_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled comments predicted toxic when the fold models' mean probability reaches the mean best-F1 threshold."""
    scores = cut_lineage(threshold_fold_scores(spark, data_dir))
    final = fold_thresholds(scores).agg(F.avg("threshold").alias("__t"))
    unl = scores.where(F.col("label").isNull()).groupBy("id").agg(F.avg("probability").alias("__p"))
    return submitted(unl.crossJoin(F.broadcast(final)).select(  # one-row threshold
        "id", F.when(F.col("__p") >= F.col("__t"), 1).otherwise(0).cast("int").alias("prediction")), "toxic-comments")


def comment_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final threshold, and out-of-fold F1 at it against predicting every comment toxic."""
    scores = cut_lineage(threshold_fold_scores(spark, data_dir))
    final = fold_thresholds(scores).agg(F.avg("threshold").alias("threshold"))
    oof = scores.where(F.col("label").isNotNull()).crossJoin(F.broadcast(final)).withColumns({
        "__pred": (F.col("probability") >= F.col("threshold")).cast("int"), "__all": F.lit(1)})
    f1 = classification_scores(oof, "label", "__pred").select(F.col("f1").alias("oof_f1"))
    base = classification_scores(oof, "label", "__all").select(F.col("f1").alias("all_positive_f1"))
    return final.crossJoin(f1).crossJoin(base)
