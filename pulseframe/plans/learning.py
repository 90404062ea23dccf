"""Learning from reviewers' frame labels: naive Bayes risk, ROC AUC and a stress model.

Training examples are the distinct label rows joined to usable frames of the
recording analysis; each (frame, reviewer) row is one example.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RISK_FLAGS
from ..functions.parsing import recording_of
from ..tables import persist, read_table
from . import recordings as R


def labelled_examples(labels: DataFrame, analysis: DataFrame) -> DataFrame:
    """Distinct label rows joined to the usable frames they point at."""
    lab = labels.distinct().withColumn("recording", recording_of(F.col("file_name")))
    ok = analysis.where(F.col("status") == "ok").select(
        "subject_id", "recording", "frame_no", "hr", "hrv_ms", "stress", "risk", *RISK_FLAGS
    )
    return lab.drop("subject_id").join(ok, ["recording", "frame_no"])


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "frame_labels")
    return labelled_examples(labels, R.analysis_of(spark, data_dir))


def fit_naive_bayes(examples: DataFrame) -> DataFrame:
    """Laplace-smoothed P(flag | label) for each risk flag and the smoothed prior.

    One aggregate computes every count; the six rows are then unpivoted.
    """
    ex = examples.where(F.col("high_risk").isNotNull())
    hi, lo = F.col("high_risk"), ~F.col("high_risk")
    aggs = [F.count_if(hi).alias("n_high"), F.count_if(lo).alias("n_low")]
    for f in RISK_FLAGS:
        aggs += [F.count_if(hi & F.col(f)).alias(f"{f}_hi"), F.count_if(lo & F.col(f)).alias(f"{f}_lo")]
    counts = ex.agg(*aggs)
    stacked = counts.select(
        "n_high", "n_low",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("factor"), F.col(f"{f}_hi").alias("k_hi"),
                     F.col(f"{f}_lo").alias("k_lo"))
            for f in RISK_FLAGS
        ])).alias("s"),
    )
    return stacked.select(
        F.col("s.factor").alias("factor"),
        ((F.col("s.k_hi") + 1) / (F.col("n_high") + 2)).alias("p_given_high"),
        ((F.col("s.k_lo") + 1) / (F.col("n_low") + 2)).alias("p_given_low"),
        "n_high", "n_low",
        ((F.col("n_high") + 1) / (F.col("n_high") + F.col("n_low") + 2)).alias("prior_high"),
    )


def score_naive_bayes(frames: DataFrame, weights: DataFrame) -> DataFrame:
    """Posterior probability of high risk for each frame under fitted weights.

    The model has exactly one row per risk flag, so it is collected (six
    rows, a fixed size) and applied as literals in one projection.
    """
    rows = {r["factor"]: r for r in weights.collect()}
    prior = next(iter(rows.values()))["prior_high"] if rows else 0.5
    a_terms, b_terms = [F.lit(prior)], [F.lit(1.0 - prior)]
    for f in RISK_FLAGS:
        ph, pl = rows[f]["p_given_high"], rows[f]["p_given_low"]
        a_terms.append(F.when(F.col(f), F.lit(ph)).otherwise(F.lit(1.0 - ph)))
        b_terms.append(F.when(F.col(f), F.lit(pl)).otherwise(F.lit(1.0 - pl)))
    a = reduce(lambda x, y: x * y, a_terms)
    b = reduce(lambda x, y: x * y, b_terms)
    return frames.withColumn("posterior", a / (a + b))


def roc_auc(examples: DataFrame, score: str, label: str) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half.

    Examples are first counted per distinct score; a running count of
    negatives over the distinct scores gives each positive's wins without
    forming pairs.  The heart-risk score takes at most 64 values, so the
    window over distinct scores is small.
    """
    ex = examples.where(F.col(label).isNotNull())
    per = ex.groupBy(score).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")
    )
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    tot = per.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"),
    )
    return tot.select(
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("examples"),
        F.col("positives").cast("bigint").alias("positives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def fit_logistic(examples: DataFrame, label: str, features: list[str], l2: float) -> DataFrame:
    """L2-regularised logistic regression on standardised features.

    Minimises mean log loss + ``l2`` * (sum of squared weights, intercept
    excluded).  Features are standardised by their mean and population SD
    over the examples; the fit is Spark ML's distributed L-BFGS.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    ex = examples.where(F.col(label).isNotNull())
    stats = ex.agg(*[x for f in features
                     for x in (F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_sd"))]).first()
    scaled = ex.select(
        F.col(label).cast("double").alias("label"),
        *[((F.col(f) - F.lit(stats[f"{f}_mean"])) / F.lit(stats[f"{f}_sd"] or 1.0)).alias(f)
          for f in features],
    )
    data = VectorAssembler(inputCols=features, outputCol="features").transform(scaled)
    model = LogisticRegression(
        regParam=2 * l2, elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=500, tol=1e-12,
    ).fit(data)
    rows = [("intercept", float(model.intercept), None, None)]
    rows += [(f, float(w), float(stats[f"{f}_mean"]), float(stats[f"{f}_sd"]))
             for f, w in zip(features, model.coefficients.toArray())]
    spark = examples.sparkSession
    return spark.createDataFrame(rows, "term string, weight double, mean double, sd double")


# Jobs -------------------------------------------------------------------------


def fit_risk_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted naive Bayes weights of the risk flags, stored as a table."""
    return persist(fit_naive_bayes(_examples(spark, data_dir)), "risk-weights")


def score_naive_bayes_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    analysis = R.analysis_of(spark, data_dir)
    weights = fit_naive_bayes(
        labelled_examples(read_table(spark, data_dir, "frame_labels"), analysis)
    )
    frames = analysis.where(F.col("status") == "ok")
    return score_naive_bayes(frames, weights).select(
        "subject_id", "recording", "frame_no", "posterior"
    )


def evaluate_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(_examples(spark, data_dir), "risk", "high_risk")


def stress_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_logistic(_examples(spark, data_dir), "stressed", ["hr", "hrv_ms", "stress"], 0.005)
