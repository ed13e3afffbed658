"""Words behind the scores of the comment classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import adjacent_pairs, word_tokens
from tessera.operators.text_explain import explain_text, pick_explanations
from tessera.plans.comment_models import tfidf_logistic_model
from tessera.plans.comments import comments
from tessera.session import cut_lineage

#: Words of an explanation that are reported, and comments in the covering pick.
TOP_WORDS, PICKS = 10, 5


def comment_text_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that move the score most, for every held-out comment that is toxic or scored as toxic.

    ``pick`` numbers the five comments that together show the most important words; it is null for the others.
    """
    fitted = tfidf_logistic_model(spark, data_dir)
    chosen = cut_lineage(fitted.score(fitted.data.where("in_holdout")).where("label = 1 OR probability >= 0.5").select("id", "label", "probability"))
    docs = comments(spark, data_dir).join(chosen, "id", "left_semi").select("id", word_tokens(F.col("comment_text")).alias("tokens"))
    score = lambda df: fitted.score(df.withColumn("terms", F.concat("tokens", adjacent_pairs(F.col("tokens")))), "score").drop("terms")
    top = cut_lineage(explain_text(docs, "id", score).where(F.col("rank") <= TOP_WORDS))
    picks = pick_explanations(top, "id", PICKS).select("id", "pick")
    return (top.join(chosen, "id").join(F.broadcast(picks), "id", "left")  # at most five rows
            .select("id", F.col("label").cast("int").alias("label"), "probability", "word", "weight", "rank", "pick"))
