"""A learned bad-outcome model over the ten risk signals.

Training rows are all clean orders; the label is 1 when the order was refunded or
returned to origin.  The features are ten zero-or-one flags, so there are at most
2^10 distinct feature rows: the orders are first aggregated to (pattern, bad count,
good count) with one distributed ``groupBy``, and logistic regression (Spark ML,
L-BFGS) is fitted on those weighted patterns.  The weighted objective is exactly the
mean log loss over all orders, so the fit equals a fit on the full table while the
optimiser touches at most 2,048 rows.

Objective: mean log loss + 0.005 * sum of squared signal weights (intercept not
penalised).  Spark ML minimises mean loss + regParam * (1/2) * ||w||^2 when
``elasticNetParam`` is 0, so ``regParam`` is 0.01, without feature standardisation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start
from ..operators.scoring import MODEL_V1, MODEL_V2, SIGNALS
from ..operators.stats import exact_percentiles
from ..session import shared_dir
from .workspace import workspace_for

L2_PER_WEIGHT = 0.005
LEARNED_HIGH_PERCENTILE = 0.9


def signal_counts(fact: DataFrame, *by: Column) -> DataFrame:
    """(``by``, ten flags, n_bad, n_good): bad and good orders per distinct flag pattern."""
    bad = (F.col("refund_flag") == 1) | (F.col("rto_flag") == 1)
    return fact.groupBy(*by, *SIGNALS).agg(F.count_if(bad).alias("n_bad"), F.count_if(~bad).alias("n_good"))


def signal_patterns(counts: DataFrame) -> DataFrame:
    """(ten flags, label, weight): orders per distinct flag pattern and outcome."""
    both = counts.select(*SIGNALS, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("n_bad").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("n_good").cast("double").alias("weight")))).alias("o"))
    return both.select(*SIGNALS, "o.label", "o.weight").where(F.col("weight") > 0)


def fit_patterns(patterns: DataFrame, l2: float = L2_PER_WEIGHT) -> dict[str, float]:
    """Fitted intercept and signal weights, keyed by term name."""
    data = VectorAssembler(inputCols=list(SIGNALS), outputCol="features").transform(patterns)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=2 * l2, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12)
    model = lr.fit(data)
    weights = {"intercept": float(model.intercept)}
    weights.update({s: float(w) for s, w in zip(SIGNALS, model.coefficients.toArray())})
    return weights


def fit_bad_outcome_model(fact: DataFrame, l2: float = L2_PER_WEIGHT) -> dict[str, float]:
    """The model of all orders in ``fact``."""
    return fit_patterns(signal_patterns(signal_counts(fact)), l2)


def bad_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """One row per term ('intercept' and the ten flags) with its fitted weight."""
    weights = fit_bad_outcome_model(workspace_for(spark, root).fact)
    return spark.createDataFrame(list(weights.items()), "term string, weight double")


def learned_scores_of(fact: DataFrame, weights: dict[str, float]) -> DataFrame:
    logit = F.lit(weights["intercept"])
    for s in SIGNALS:
        logit = logit + F.col(s).cast("double") * F.lit(weights[s])
    scored = fact.select("order_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("p_bad"))
    cut = exact_percentiles(scored, [("p", "p_bad", LEARNED_HIGH_PERCENTILE)]).select("p").scalar()
    return scored.withColumn("learned_band", F.when(F.col("p_bad") >= cut, "High").otherwise("Other"))


def learned_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per order: probability of a bad outcome under the learned model, and its band."""
    ws = workspace_for(spark, root)
    return learned_scores_of(ws.fact, fit_bad_outcome_model(ws.fact))


def ranking_quality(scored: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, auc): the chance that a random bad order scores above a random good one.

    ``scored`` has ``score``, ``n_bad`` and ``n_good``; orders of equal score count half.  Rows are
    summed per score first, so only as many as there are scores are put in order.  Null without
    bad or without good orders.
    """
    per_score = scored.groupBy(*groups, "score").agg(F.sum("n_bad").alias("bad"), F.sum("n_good").alias("good"))
    up_to = Window.partitionBy(*groups).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    below = F.sum("good").over(up_to) - F.col("good") / 2
    return (per_score.withColumn("won", F.col("bad") * below).groupBy(*groups)
            .agg(F.try_divide(F.sum("won"), F.sum("bad").cast("double") * F.sum("good")).alias("auc")))


def monthly_model_backtest_of(fact: DataFrame) -> DataFrame:
    """Per month of order time, except the first, how well three scores tell bad orders from good ones.

    The learned model only knows the months before, and its figures are null if those lack bad or
    good orders.  All scores follow from the ten flags, so the orders are summed once per month and
    flag pattern; fits and rankings use these sums.
    """
    shared_dir(fact.sparkSession)
    timed = fact.where(F.col("order_ts").isNotNull())
    counts = signal_counts(timed, month_start("order_ts").alias("month_start")).coalesce(1).checkpoint()
    months = counts.groupBy("month_start").agg(F.sum("n_bad"), F.sum("n_good")).orderBy("month_start").collect()
    fitted, bad, good = [], 0, 0
    for month, more_bad, more_good in months:
        if bad and good:
            weights = fit_patterns(signal_patterns(counts.where(F.col("month_start") < F.lit(month))))
            fitted.append((month, *[weights[term] for term in ("intercept", *SIGNALS)]))
        bad, good = bad + more_bad, good + more_good
    terms = ", ".join(f"_{s} double" for s in ("intercept", *SIGNALS))
    models = fact.sparkSession.createDataFrame(fitted, f"month_start date, {terms}")  # a row a month
    logit = sum((F.col(s) * F.col(f"_{s}") for s in SIGNALS), F.col("_intercept"))
    scored = (counts.join(F.broadcast(models), "month_start", "left")
              .where(F.col("month_start") > F.lit(months[0][0] if months else None).cast("date"))
              .withColumn("p_bad", 1 / (1 + F.exp(-logit))))
    scores = {"auc_first": MODEL_V1.score(), "auc_second": MODEL_V2.score(), "auc_learned": F.col("p_bad")}
    each = scored.select("month_start", "n_bad", "n_good", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), s.cast("double").alias("score")) for name, s in scores.items()])).alias("m"))
    quality = ranking_quality(each.select("month_start", "n_bad", "n_good", "m.*").where(F.col("score").isNotNull()),
                              ["month_start", "model"])
    wide = quality.groupBy("month_start").agg(*[F.max(F.when(F.col("model") == name, F.col("auc"))).alias(name) for name in scores])
    loss = -F.col("n_bad") * F.ln("p_bad") - F.col("n_good") * F.ln(1 - F.col("p_bad"))
    totals = scored.groupBy("month_start").agg(
        F.sum(F.col("n_bad") + F.col("n_good")).alias("orders"), F.sum("n_bad").alias("bad_orders"),
        (F.sum(loss) / F.sum(F.col("n_bad") + F.col("n_good"))).alias("log_loss"))
    return totals.join(wide, "month_start").select("month_start", "orders", "bad_orders", *scores, "log_loss")


def monthly_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well both risk models and a model of earlier months rank each month's orders."""
    return monthly_model_backtest_of(workspace_for(spark, root).fact)
