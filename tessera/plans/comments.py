"""Comment jobs: cleaning, vocabulary, id sequences, TF-IDF, sample weights and bias metrics.

All text work is JVM-side (regular expressions and higher-order array
functions).  Token-level joins explode documents and regroup them by id, so a
task never holds more than its share of documents; the only broadcast is the
capped vocabulary (at most ``MAX_WORDS`` entries).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import stable_hash
from tessera.functions.text import adjacent_pairs, clean_text, split_whitespace, word_tokens
from tessera.operators import metrics
from tessera.operators.ranking import average_rank, global_row_number
from tessera.operators.text import encode_tokens, explode_tokens, fit_vocabulary, pad_left, pad_right
from tessera.operators.topk import top_k_per_group
from tessera.sources.tables import read_table

# Toxicity labels and the share each is read from (a label is 1 when share >= 0.5).
LABELS = [("toxic", "target"), ("severe_toxic", "severe_toxicity"), ("obscene", "obscene"),
          ("threat", "threat"), ("insult", "insult"), ("identity_hate", "identity_attack")]
AUXILIARY = ["severe_toxicity", "obscene", "identity_attack", "insult", "threat"]
IDENTITIES = ["male", "female", "homosexual_gay_or_lesbian", "christian", "jewish", "muslim", "black", "white",
              "psychiatric_or_mental_illness"]
MAX_WORDS = 400_000
SEQUENCE_LENGTH = 220
SEED = 42


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("target").isNotNull())


def binary(share: str) -> Column:
    return F.when(F.col(share) >= 0.5, 1).otherwise(0)


def with_labels(df: DataFrame) -> DataFrame:
    return df.withColumns({name: binary(share) for name, share in LABELS})


def with_clean_text(df: DataFrame) -> DataFrame:
    return df.withColumn("clean_text", clean_text(F.col("comment_text")))


def comment_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment text with noise deleted, punctuation set apart and contractions split."""
    return with_clean_text(comments(spark, data_dir)).select("id", "clean_text")


def clean_words(df: DataFrame) -> DataFrame:
    """(id, pos, word) of clean_text split on single spaces, empty pieces dropped."""
    return explode_tokens(df, "id", F.filter(F.split("clean_text", " "), lambda w: w != ""))


def build_vocabulary(df: DataFrame) -> DataFrame:
    """Word ids from the labelled comments' clean text."""
    return fit_vocabulary(clean_words(with_clean_text(labelled(df))), "id", max_id=MAX_WORDS)


def comment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word ids of the labelled comments' cleaned words, by falling frequency."""
    return build_vocabulary(comments(spark, data_dir)) \
        .select("word", "occurrences", "first_id", "word_id", "in_vocabulary")


def word_ids(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """(id, ids): each comment's in-vocabulary word ids in text order; empty when none."""
    kept = F.broadcast(vocab.where("in_vocabulary").select("word", "word_id"))  # at most MAX_WORDS rows
    enc = encode_tokens(clean_words(df), "id", kept)
    return df.select("id").join(enc, "id", "left") \
        .withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))


def comment_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment as 220 word ids: its last words kept, padded on the left."""
    df = with_clean_text(comments(spark, data_dir))
    ids = word_ids(df, build_vocabulary(df))
    return ids.select("id", F.size("ids").cast("int").alias("n_ids"),
                      pad_left(F.col("ids"), SEQUENCE_LENGTH).alias("sequence"))


def comment_framed_sequences(spark: SparkSession, data_dir: str, start: int = 101, end: int = 102) -> DataFrame:
    """Transformer inputs: start id, first L - 2 word ids, end id, right padding and a mask."""
    df = with_clean_text(comments(spark, data_dir))
    ids = word_ids(df, build_vocabulary(df))
    body = F.slice("ids", 1, SEQUENCE_LENGTH - 2)
    framed = F.concat(F.array(F.lit(start)), body, F.array(F.lit(end)))
    return ids.select("id", pad_right(framed, SEQUENCE_LENGTH).alias("ids"),
                      pad_right(F.transform(framed, lambda x: F.lit(1)), SEQUENCE_LENGTH).alias("mask"),
                      (F.size("ids") > SEQUENCE_LENGTH - 2).alias("truncated"))


def comment_sentence_grid(spark: SparkSession, data_dir: str, sentences: int = 10, words: int = 150) -> DataFrame:
    """Each comment as its first 10 sentences by 150 word ids."""
    df = with_clean_text(comments(spark, data_dir))
    vocab = build_vocabulary(df).select("word", "word_id", "in_vocabulary")
    toks = clean_words(df)
    end = F.col("word").isin(".", "!", "?")
    w = Window.partitionBy("id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    toks = toks.withColumn("sent", F.coalesce(F.sum(end.cast("int")).over(w), F.lit(0)))
    n_sent = toks.groupBy("id").agg(F.countDistinct("sent").cast("int").alias("n_sentences"))
    kept = (toks.where(F.col("sent") < sentences).join(vocab, "word", "left")
            .where(F.coalesce(F.col("in_vocabulary"), F.lit(True)))
            .withColumn("word_id", F.coalesce("word_id", F.lit(0))))
    per_sent = kept.groupBy("id", "sent").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "word_id"))), lambda s: s["word_id"]).alias("w"))
    # Sentence numbers count every sentence, so a sentence whose words were all
    # skipped still takes its row of zeros.
    per_doc = per_sent.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("sent", "w"))).alias("m"))
    rows = F.transform(F.sequence(F.lit(0), F.lit(sentences - 1)),
                       lambda i: pad_right(F.coalesce(F.element_at(F.col("m"), i), F.array().cast("array<int>")),
                                           words))
    out = df.select("id").join(per_doc, "id", "left").join(n_sent, "id", "left")
    return out.select("id", F.coalesce("n_sentences", F.lit(0)).alias("n_sentences"), rows.alias("grid"))


def lemmatize(df: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(id, lemmatized): each clean_text token replaced by its lemma from (word, lemma), else kept."""
    toks = explode_tokens(df, "id", F.split("clean_text", " "))
    j = toks.join(lemmas.select("word", "lemma"), "word", "left").withColumn("out", F.coalesce("lemma", "word"))
    return j.groupBy("id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "out"))), lambda s: s["out"]), " ")
        .alias("lemmatized"))


def comment_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, capitals, word counts and ratios, and a non-ASCII flag per comment."""
    df = comments(spark, data_dir)
    t = F.col("comment_text")
    words = split_whitespace(t)
    return df.select(
        "id",
        F.length(t).cast("int").alias("n_chars"),
        F.regexp_count(t, F.lit("\\p{IsUppercase}")).cast("int").alias("n_upper"),
        F.size(words).cast("int").alias("n_words"),
        F.size(F.array_distinct(words)).cast("int").alias("n_unique_words"),
        t.rlike("[^\\x00-\\x7F]").alias("has_non_ascii"),
    ).select("id", "n_chars", "n_upper",
             F.when(F.col("n_chars") > 0, F.col("n_upper") / F.col("n_chars")).alias("upper_ratio"),
             "n_words", "n_unique_words",
             F.when(F.col("n_words") > 0, F.col("n_unique_words") / F.col("n_words")).alias("unique_ratio"),
             "has_non_ascii")


def comment_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of the six labels each labelled comment carries, and its non-zero rated shares."""
    df = labelled(comments(spark, data_dir))
    shares = ["target", *AUXILIARY]
    nonzero = sum((F.when(F.col(s).isNotNull() & (F.col(s) != 0), 1).otherwise(0) for s in shares), F.lit(0))
    # Two labels take the names of their shares, so the shares are counted first.
    df = with_labels(df.withColumn("nonzero_shares", nonzero.cast("int")))
    label_sum = sum((F.col(n) for n, _ in LABELS), F.lit(0))
    return df.select("id", label_sum.cast("int").alias("label_sum"), "nonzero_shares")


def sample_weights(df: DataFrame, identities=IDENTITIES, cutoff: float = 0.5) -> DataFrame:
    """0.25 * (1 + any identity + positive with any identity absent + negative with any identity)."""
    present = [F.coalesce(F.col(c) >= cutoff, F.lit(False)) for c in identities]
    any_identity = F.greatest(*present) if len(present) > 1 else present[0]
    any_absent = ~F.least(*present) if len(present) > 1 else ~present[0]
    label = F.when(F.col("target") >= 0.5, 1).otherwise(0)
    df = df.withColumns({"label": label, "any_identity": any_identity, "__absent": any_absent})
    w = 0.25 * (1 + F.col("any_identity").cast("int")
                + ((F.col("label") == 1) & F.col("__absent")).cast("int")
                + ((F.col("label") == 0) & F.col("any_identity")).cast("int"))
    return df.withColumn("weight", w.cast("double")).drop("__absent")


def comment_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity-aware training weights per labelled comment."""
    return sample_weights(labelled(comments(spark, data_dir))).select(
        "id", F.col("label").cast("int").alias("label"), "any_identity", "weight")


def subgroup_auc_report(df: DataFrame, label: str, score: str, identities=IDENTITIES,
                        cutoff: float = 0.5) -> DataFrame:
    """Per identity: subgroup size, subgroup AUC, BPSN AUC and BSPN AUC.

    Each row is tagged with the (identity, kind) slices it belongs to and one
    grouped AUC scores every slice; the tags are aggregated per distinct score
    before any shuffle, so the expansion never travels.
    """
    y = F.col(label) == 1
    tags = []
    for ident in identities:
        member = F.coalesce(F.col(ident) >= cutoff, F.lit(False))
        for kind, cond in (("subgroup", member), ("bpsn", (member & ~y) | (~member & y)),
                           ("bspn", (member & y) | (~member & ~y))):
            tags.append(F.when(cond, F.struct(F.lit(ident).alias("identity"), F.lit(kind).alias("kind"))))
    long = df.select(label, score, F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t")) \
             .select("t.identity", "t.kind", label, score)
    a = metrics.auc(long, label, score, by=["identity", "kind"])
    sizes = df.select(F.explode(F.array(*[F.when(F.coalesce(F.col(i) >= cutoff, F.lit(False)), F.lit(i))
                                          for i in identities])).alias("identity")) \
              .where(F.col("identity").isNotNull()).groupBy("identity").agg(F.count(F.lit(1)).alias("subgroup_size"))
    piv = a.groupBy("identity").pivot("kind", ["subgroup", "bpsn", "bspn"]).agg(F.first("auc"))
    names = df.sparkSession.createDataFrame([(i,) for i in identities], "identity string")
    return (names.join(sizes, "identity", "left").join(piv, "identity", "left")
            .select("identity", F.coalesce("subgroup_size", F.lit(0)).cast("bigint").alias("subgroup_size"),
                    F.col("subgroup").alias("subgroup_auc"), F.col("bpsn").alias("bpsn_auc"),
                    F.col("bspn").alias("bspn_auc")))


def scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled comments with label = target >= 0.5 and the stand-in score (insult share)."""
    df = labelled(comments(spark, data_dir))
    return df.withColumns({"label": F.when(F.col("target") >= 0.5, 1).otherwise(0), "score": F.col("insult")})


def comment_subgroup_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identity subgroup: size, AUC within it, and the background-versus-subgroup AUCs."""
    return subgroup_auc_report(scored_labelled(spark, data_dir), "label", "score")


def bias_score(overall: DataFrame, report: DataFrame, power: float = -5.0) -> DataFrame:
    """(overall AUC + power means of subgroup, BPSN and BSPN AUCs) / 4."""
    pm = report.agg(metrics.power_mean("subgroup_auc", power).alias("subgroup_power_mean"),
                    metrics.power_mean("bpsn_auc", power).alias("bpsn_power_mean"),
                    metrics.power_mean("bspn_auc", power).alias("bspn_power_mean"))
    j = overall.select(F.col("auc").alias("overall_auc")).crossJoin(pm)
    return j.withColumn("bias_score", (F.col("overall_auc") + F.col("subgroup_power_mean")
                                       + F.col("bpsn_power_mean") + F.col("bspn_power_mean")) / 4)


def comment_bias_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single bias-aware score: overall AUC blended with power means of the per-identity AUCs."""
    df = scored_labelled(spark, data_dir)
    overall = metrics.auc(df, "label", "score")
    return bias_score(overall, subgroup_auc_report(df, "label", "score"))


def comment_roc_auc_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the target share for each toxicity label, and their macro average."""
    df = with_labels(labelled(comments(spark, data_dir)))
    long = df.select(F.col("target").alias("score"),
                     F.explode(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("y")) for n, _ in LABELS]))
                     .alias("l")).select("l.label", "l.y", "score")
    a = metrics.auc(long, "y", "score", by=["label"]).select("label", "positives", "auc")
    macro = a.agg(F.avg("auc").alias("auc")).select(F.lit("macro").alias("label"),
                                                    F.lit(None).cast("bigint").alias("positives"), "auc")
    return a.unionByName(macro)


def comment_classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and binary F1 of the stand-in 0/1 prediction (insult share >= 0.5)."""
    df = scored_labelled(spark, data_dir).withColumn("prediction", F.when(F.col("insult") >= 0.5, 1).otherwise(0))
    return metrics.classification_scores(df, "label", "prediction")


def comment_outcome_examples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first comments by id in each true/false positive/negative cell."""
    df = scored_labelled(spark, data_dir).withColumn("prediction", F.when(F.col("insult") >= 0.5, 1).otherwise(0))
    cell = (F.when((F.col("label") == 1) & (F.col("prediction") == 1), "TP")
            .when((F.col("label") == 0) & (F.col("prediction") == 1), "FP")
            .when((F.col("label") == 0) & (F.col("prediction") == 0), "TN").otherwise("FN"))
    top = top_k_per_group(df.select(cell.alias("cell"), "id", "comment_text"), ["cell"], [F.col("id").asc()], k,
                          salt_on=["id"])
    return top.select("cell", F.col("rank").cast("int").alias("rank"), "id", "comment_text")


def comment_best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insult-share threshold with the best F1 for the toxic label."""
    return metrics.best_f1_threshold(scored_labelled(spark, data_dir), "label", "score")


def comment_weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-weighted cross-entropy of the stand-in score, with the mean auxiliary loss."""
    df = sample_weights(labelled(comments(spark, data_dir)))
    q = F.when(F.col("insult").isNotNull(), F.least(F.greatest(F.col("insult"), F.lit(1e-7)), F.lit(1 - 1e-7)))
    df = df.withColumn("__q", q)
    main = F.sum(F.col("weight") * metrics.log_loss_terms(F.col("label"), F.col("__q"))) / F.count(F.lit(1))
    aux = [F.avg(metrics.log_loss_terms(F.col(a), F.col("__q"))) for a in AUXILIARY]
    return df.agg(F.count(F.lit(1)).alias("rows"), main.alias("main_loss"),
                  (sum(aux[1:], aux[0]) / len(aux)).alias("aux_loss"))


def comment_prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, Spearman and Kendall tau-b between two stand-in model scores."""
    df = labelled(comments(spark, data_dir)).select(F.col("insult").alias("a"), F.col("obscene").alias("b"))
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    both = df.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    p = both.agg(metrics.pearson(F.col("a"), F.col("b")).alias("pearson"))
    return (rows.crossJoin(p).crossJoin(metrics.spearman(df, "a", "b")).crossJoin(metrics.kendall_tau_b(df, "a", "b"))
            .select("rows", "pearson", "spearman", "kendall_tau_b"))


def comment_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of three stand-in model scores, plainly and in log space."""
    df = labelled(comments(spark, data_dir))
    scores, weights = ["insult", "obscene", "threat"], [1.0, 2.0, 4.0]
    total = sum(weights)
    blend = sum((w * F.col(s) for s, w in zip(scores, weights)), F.lit(0.0)) / total
    log_blend = F.exp(sum((w * F.ln(F.col(s) + 1e-6) for s, w in zip(scores, weights)), F.lit(0.0)) / total) - 1e-6
    return df.select("id", blend.alias("blend"), log_blend.alias("log_blend"))


# Ordered literal replacements, each applied to the previous result.
SEQUENTIAL_RULES = [("won't", "will not"), ("can't", "can not"), ("n't", " not"), ("&", " and "),
                    ("@", " at "), ("0", " zero "), ("1", " one ")]


def rewrite_sequential(text: Column, rules) -> Column:
    for search, repl in rules:
        text = F.replace(text, F.lit(search), F.lit(repl))
    return text


def comment_rewrite_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment text after an ordered list of literal replacements."""
    return comments(spark, data_dir).select("id", rewrite_sequential(F.col("comment_text"), SEQUENTIAL_RULES)
                                            .alias("text"))


# Phrase dictionary scanned once from the left; at each position the first
# listed key that matches wins.
SINGLE_PASS_RULES = [("won't", "will not"), ("n't", " not"), ("'re", " are"), ("&", " and "), ("@", " at "),
                     ("caf", "cafe"), ("café", "coffee")]


def rewrite_single_pass(text: Column, rules) -> Column:
    """One left-to-right scan with an ordered alternation; replaced text is never rescanned."""
    pattern = "|".join(re.escape(k) for k, _ in rules)
    mapping = F.create_map(*[F.lit(x) for kv in rules for x in kv])
    pieces = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    rest = F.zip_with(matches, F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))),
                      lambda m, p: F.concat(F.element_at(mapping, m), p))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.element_at(pieces, 1), F.array_join(rest, "")))


def comment_rewrite_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment text rewritten by a phrase dictionary in one left-to-right scan."""
    return comments(spark, data_dir).select("id", rewrite_single_pass(F.col("comment_text"), SINGLE_PASS_RULES)
                                            .alias("text"))


def comment_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """A seeded sample of exactly n comments (all when fewer), independent of partitioning."""
    df = comments(spark, data_dir).select("id", "comment_text")
    return df.orderBy(stable_hash("id", seed=seed), "id").limit(n)


def stratified_folds(df: DataFrame, id_col: str, label: Column, k: int = 5, seed: int = SEED) -> DataFrame:
    """Within each class, rows ranked by a seeded hash and dealt round-robin into k folds."""
    t = df.select(id_col, label.alias("__class"), stable_hash(id_col, seed=seed).alias("__h"))
    r = global_row_number(t, [F.col("__h"), F.col(id_col)], "__r", by=["__class"])
    return r.select(id_col, "__class", ((F.col("__r") - 1) % k).cast("int").alias("fold"))


def comment_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled five-fold assignment of labelled comments, stratified by the toxic label."""
    df = labelled(comments(spark, data_dir))
    return stratified_folds(df, "id", F.when(F.col("target") >= 0.5, 1).otherwise(0)).select("id", "fold")


def term_frequencies(docs: DataFrame, id_col: str, terms: Column) -> DataFrame:
    """(id, term, tf): occurrences of each term in each document."""
    return docs.select(id_col, F.explode(terms).alias("term")).groupBy(id_col, "term").agg(
        F.count(F.lit(1)).alias("tf"))


def kept_terms(docs: DataFrame, tf: DataFrame, min_df: int = 1, max_terms: int | None = None) -> DataFrame:
    """(term, idf) of the terms in at least ``min_df`` documents, then the ``max_terms`` most frequent.

    idf = ln((1 + N) / (1 + df)) + 1 for N documents and df documents holding
    the term; ties on total count are broken by term.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("__N"))
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    stats = stats.where(F.col("df") >= min_df)
    if max_terms is not None:
        stats = global_row_number(stats, [F.col("total").desc(), F.col("term").asc()], "__r") \
            .where(F.col("__r") <= max_terms).drop("__r")
    return stats.crossJoin(F.broadcast(n_docs)).withColumn(
        "idf", F.ln((1 + F.col("__N")) / (1 + F.col("df"))) + 1).select("term", "idf")


def tfidf(docs: DataFrame, id_col: str, terms: Column, min_df: int = 1, max_terms: int | None = None,
          normalize: bool = True) -> DataFrame:
    """(id, term, weight): count * (ln((1 + N) / (1 + df)) + 1), rows divided by their L2 norm.

    Terms kept as in :func:`kept_terms`.  The kept-term table has a bounded
    size (``max_terms``) and is broadcast when the cap is given.
    """
    tf = term_frequencies(docs, id_col, terms)
    stats = kept_terms(docs, tf, min_df, max_terms)
    if max_terms is not None:
        stats = F.broadcast(stats)
    w = tf.join(stats, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    if normalize:
        norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(id_col)))
        w = w.withColumn("weight", F.col("weight") / norm)
    return w.select(id_col, "term", "weight").where(F.col("weight") != 0)


def unigrams_and_pairs(text: Column) -> Column:
    toks = word_tokens(text)
    return F.concat(toks, adjacent_pairs(toks))


def comment_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised TF-IDF of words and adjacent word pairs per comment, rare terms removed."""
    df = comments(spark, data_dir)
    return tfidf(df, "id", unigrams_and_pairs(F.col("comment_text")), min_df=10, max_terms=100_000)


def comment_top_terms_per_label(spark: SparkSession, data_dir: str, k: int = 10, floor: float = 0.1) -> DataFrame:
    """The terms with the highest mean TF-IDF weight among comments carrying each label."""
    df = with_labels(labelled(comments(spark, data_dir)))
    w = tfidf(df, "id", word_tokens(F.col("comment_text")))
    w = w.where(F.col("weight") >= floor)
    lab = df.select("id", F.explode(F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n, _ in LABELS])).alias("label")) \
            .where(F.col("label").isNotNull())
    docs_per_label = lab.groupBy("label").agg(F.count(F.lit(1)).alias("__docs"))
    sums = w.join(lab, "id").groupBy("label", "term").agg(F.sum("weight").alias("__sum"))
    mean = sums.join(F.broadcast(docs_per_label), "label").withColumn("mean_weight", F.col("__sum") / F.col("__docs"))
    top = top_k_per_group(mean.select("label", "term", "mean_weight"), ["label"],
                          [F.col("mean_weight").desc(), F.col("term").asc()], k, salt_on=["term"])
    return top.select("label", F.col("rank").cast("int").alias("rank"), "term", "mean_weight")


def comment_word_frequencies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent words per toxicity label and among clean comments."""
    df = with_labels(labelled(comments(spark, data_dir)))
    any_label = F.greatest(*[F.col(n) for n, _ in LABELS]) == 1
    tags = [F.when(F.col(n) == 1, F.lit(n)) for n, _ in LABELS] + [F.when(~any_label, F.lit("clean"))]
    lab = df.select("id", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("label"))
    words = df.select("id", F.explode(word_tokens(F.col("comment_text"))).alias("word"))
    counts = words.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n")).join(lab, "id") \
        .groupBy("label", "word").agg(F.sum("n").alias("count"))
    top = top_k_per_group(counts, ["label"], [F.col("count").desc(), F.col("word").asc()], k, salt_on=["word"])
    return top.select("label", F.col("rank").cast("int").alias("rank"), "word", "count")


def align_embeddings(vocab: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """A vector per vocabulary word: exact, lower-case, then title-case match, else zeros."""
    v = vectors.select(F.col("w").alias("__w"), F.col("vector").alias("__v"))
    title = F.concat(F.upper(F.substring("word", 1, 1)), F.lower(F.expr("substring(word, 2)")))
    tries = [("exact", F.col("word")), ("lower", F.lower("word")), ("title", title)]
    df = vocab.select("word_id", "word")
    for name, key in tries:
        df = df.withColumn(f"__k_{name}", key).join(
            v.withColumnsRenamed({"__w": f"__k_{name}", "__v": f"__v_{name}"}), f"__k_{name}", "left")
    matched = (F.when(F.col("__v_exact").isNotNull(), "exact").when(F.col("__v_lower").isNotNull(), "lower")
               .when(F.col("__v_title").isNotNull(), "title").otherwise("none"))
    vec = F.coalesce("__v_exact", "__v_lower", "__v_title", F.array_repeat(F.lit(0.0).cast("float"), dim))
    return df.select("word_id", "word", matched.alias("matched"), vec.alias("vector"))


def combine_embeddings(a: DataFrame, b: DataFrame, key: str = "word_id") -> DataFrame:
    """Concatenate aligned vectors of two sources per key."""
    return a.select(key, F.col("vector").alias("__a")).join(b.select(key, F.col("vector").alias("__b")), key) \
        .select(key, F.concat("__a", "__b").alias("vector"))


def embedding_moments(vectors: DataFrame) -> DataFrame:
    """Mean and population standard deviation over all components of all vectors (one row)."""
    return vectors.select(F.explode("vector").alias("x")).agg(
        F.avg("x").alias("mean_a"), F.stddev_pop("x").alias("std_a"))
