"""Forecasts and text classifiers over loaded filings.

* ``spend_forecast``: next-year spend per company from a least-squares line
  through its annual totals, computed with ``regr_slope``/``regr_intercept``
  aggregates (one pass, no per-company Python).
* ``topic_text_model``: Spark ML pipeline (tokenizer, hashed term
  frequencies, IDF, logistic regression) that learns the issue-code topic
  flag from issue text, to flag filings that carry no codes.
* ``issue_code_model``: Spark ML multinomial naive Bayes over hashed term
  counts, trained on one row per (filing, code); it ranks codes per filing.
  Its model is a dense classes x features matrix, so the hashed feature
  space is kept at 2^15 (about 70 codes x 32768 doubles).

Train/test splits assign each filing to a side by a seeded hash of its id,
so every filing is used and the split does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.functions import code_flag, code_list, is_missing_text

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def spend_forecast(annual: DataFrame, partial_year: int = params.PARTIAL_YEAR,
                   periods_seen: int = params.PERIODS_SEEN,
                   periods_per_year: int = params.PERIODS_PER_YEAR) -> DataFrame:
    """Next-year spend per company from a straight line through its annual totals.

    The partial year is scaled to a full-year run rate before fitting.  A
    company with one year of history is forecast flat.
    """
    a = annual.groupBy("company", "year").agg(F.sum("usd").alias("usd"))
    scale = F.when(F.col("year") == F.lit(partial_year),
                   F.lit(periods_per_year / periods_seen)).otherwise(F.lit(1.0))
    y = F.col("usd").cast("double") * scale
    x = F.col("year").cast("double")
    g = a.groupBy("company").agg(
        F.count(F.lit(1)).alias("years"),
        F.max("year").alias("last_year"),
        F.regr_slope(y, x).alias("slope_usd"),
        F.regr_intercept(y, x).alias("_b"),
        F.max_by(y, F.col("year")).alias("_last"),
    )
    nxt = F.col("last_year") + F.lit(1)
    return g.select(
        "company", "years", "last_year", nxt.cast("int").alias("forecast_year"),
        F.when(F.col("years") >= 2, F.col("_b") + F.col("slope_usd") * nxt.cast("double"))
        .otherwise(F.col("_last")).alias("forecast_usd"),
        "slope_usd",
        F.when(F.col("years") >= 2, F.lit("linear")).otherwise(F.lit("flat")).alias("method"),
    )


def split_side(key_col: str, seed: int, test_share: float):
    """True for the test side: a seeded hash of the key mapped to [0, 1)."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key_col)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return u < F.lit(test_share)


def _text_ok():
    return ~is_missing_text("specific_issues")


def has_codes():
    return F.coalesce(F.size(code_list("issue_codes")), F.lit(0)) > 0


def _text():
    """Issue text for the tokenizer, never null (Spark may evaluate it before a null filter)."""
    return F.coalesce(F.col("specific_issues"), F.lit("")).alias("specific_issues")


def _features(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol="specific_issues", outputCol="_tokens", pattern=TOKEN_PATTERN,
                       toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
    ]


def topic_training_rows(filings: DataFrame, codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """Filings with usable text and at least one issue code, labelled by the code topic flag."""
    return filings.where(_text_ok() & has_codes()).select(
        "filing_uuid", "company", _text(),
        code_flag("issue_codes", codes).cast("double").alias("label"))


def fit_topic_model(rows: DataFrame, num_features: int = 1 << 16, reg: float = 0.01,
                    max_iter: int = 25) -> PipelineModel:
    stages = _features(num_features) + [
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(rows)


def evaluate_topic_model(filings: DataFrame, seed: int = 11, test_share: float = 0.2,
                         codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """Held-out accuracy and area under ROC, with the majority-class accuracy to beat."""
    rows = topic_training_rows(filings, codes).withColumn("_test", split_side("filing_uuid", seed, test_share))
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    model = fit_topic_model(train)
    pred = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(pred)
    majority = train.agg(F.avg("label")).first()[0] or 0.0
    base_label = 1.0 if majority >= 0.5 else 0.0
    m = pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(base_label)).cast("double")).alias("baseline_accuracy"),
    )
    return m.withColumn("auc", F.lit(auc))


def topic_text_classifier(filings: DataFrame, codes: Sequence[str] = params.TOPIC_CODES) -> DataFrame:
    """Topic flag predicted from text for filings that carry no issue codes, with its probability."""
    rows = topic_training_rows(filings, codes)
    if rows.isEmpty():
        return filings.sparkSession.createDataFrame(
            [], "filing_uuid string, company string, topic_probability double, predicted_flag boolean")
    model = fit_topic_model(rows)
    target = filings.where(_text_ok() & ~has_codes()).select("filing_uuid", "company", _text())
    pred = model.transform(target)
    return pred.select(
        "filing_uuid", "company",
        vector_to_array("probability")[1].alias("topic_probability"),
        (F.col("prediction") == 1.0).alias("predicted_flag"),
    )


def code_training_rows(filings: DataFrame) -> DataFrame:
    """One row per (filing, issue code) of filings with usable text."""
    return filings.where(_text_ok() & has_codes()).select(
        "filing_uuid", _text(), F.explode(code_list("issue_codes")).alias("code"))


def fit_code_model(rows: DataFrame, num_features: int = 1 << 15,
                   smoothing: float = 1.0) -> tuple[list[str], PipelineModel]:
    """Code labels (by index) and a text-to-code naive Bayes model trained on (filing, code) rows."""
    indexer = StringIndexer(inputCol="code", outputCol="label", handleInvalid="skip").fit(rows)
    stages = _features(num_features) + [
        NaiveBayes(featuresCol="_tf", labelCol="label", smoothing=smoothing, modelType="multinomial")]
    model = Pipeline(stages=stages).fit(indexer.transform(rows))
    return list(indexer.labels), model


def _ranked_codes(labels: list[str], model: PipelineModel, docs: DataFrame, k: int) -> DataFrame:
    scored = model.transform(docs)
    probs = vector_to_array("probability")
    top = F.slice(F.sort_array(F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("i")))), 1, k)
    lit_labels = F.array(*[F.lit(x) for x in labels])
    codes = F.transform(top, lambda s: F.element_at(lit_labels, s["i"] + F.lit(1)))
    return scored.select("filing_uuid", codes.alias("predicted_codes"))


def issue_code_classifier(filings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most likely issue codes from text, for filings that carry no codes."""
    rows = code_training_rows(filings)
    if rows.isEmpty():
        return filings.sparkSession.createDataFrame(
            [], "filing_uuid string, company string, predicted_codes array<string>")
    labels, model = fit_code_model(rows)
    target = filings.where(_text_ok() & ~has_codes()).select("filing_uuid", "company", _text())
    ranked = _ranked_codes(labels, model, target, k)
    return target.select("filing_uuid", "company").join(ranked, "filing_uuid")


def evaluate_code_model(filings: DataFrame, k: int = 3, seed: int = 11,
                        test_share: float = 0.2) -> DataFrame:
    """Held-out precision of the top code and recall within the top ``k``, with a most-frequent-code baseline."""
    labelled = filings.where(_text_ok() & has_codes()).select(
        "filing_uuid", _text(), code_list("issue_codes").alias("actual")).withColumn(
        "_test", split_side("filing_uuid", seed, test_share))
    train_docs, test_docs = labelled.where(~F.col("_test")), labelled.where(F.col("_test"))
    rows = train_docs.select("filing_uuid", "specific_issues", F.explode("actual").alias("code"))
    labels, model = fit_code_model(rows)
    top = rows.groupBy("code").count().orderBy(F.col("count").desc(), F.col("code")).first()
    base_code = top["code"] if top else ""
    ranked = _ranked_codes(labels, model, test_docs.select("filing_uuid", "specific_issues"), k)
    j = test_docs.join(ranked, "filing_uuid").withColumn("_base", F.lit(base_code))
    hit_k = F.size(F.array_intersect("actual", "predicted_codes"))
    return j.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.array_contains("actual", F.col("predicted_codes")[0]).cast("double")).alias("precision_at_1"),
        F.avg(hit_k / F.least(F.size("actual"), F.lit(k))).alias("recall_at_k"),
        F.avg(F.array_contains("actual", F.col("_base")).cast("double")).alias("baseline_precision_at_1"),
    )
