"""Basket analysis, buyer segmentation, forecasting and pass prediction."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.time import month_start
from tally.operators.itemsets import frequent_itemsets
from tally.plans.common import orders_with_territory
from tally.plans.sales import buyer_rfm_scores
from tally.session import ensure_checkpoint_dir
from tally.sources.tables import TablesLike, open_tables


def _baskets(t) -> DataFrame:
    """Distinct (order_id, product_id) over every line, with or without a header."""
    return t["order_line"].select("order_id", "product_id").distinct()


def frequent_product_pairs(spark: SparkSession, tables: TablesLike,
                           min_orders: int = 50) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    Only products that are themselves in ``min_orders`` baskets can pair,
    so baskets are cut to those before pairs are formed.
    """
    t = open_tables(spark, tables)
    sets = frequent_itemsets(_baskets(t), "order_id", "product_id", F.lit(min_orders), 2)
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("product"), "orders")
    pairs = sets.where(F.col("size") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), "orders")
    a = singles.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = singles.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b")


def frequent_product_sets(spark: SparkSession, tables: TablesLike, min_support: float = 0.005,
                          max_size: int = 4) -> DataFrame:
    """All product sets of up to ``max_size`` items in at least ``min_support`` of baskets."""
    t = open_tables(spark, tables)
    baskets = _baskets(t)
    total = baskets.select(F.count_distinct("order_id")).first()[0]
    return frequent_itemsets(baskets, "order_id", "product_id", F.lit(total * Decimal(str(min_support))), max_size)


def buyer_segments(spark: SparkSession, tables: TablesLike, k: int = 4, seed: int = 7,
                   as_of=dt.datetime(2026, 1, 1), max_iter: int = 30) -> DataFrame:
    """Group buyers into ``k`` segments by recency, frequency and spend (k-means).

    Features are log-scaled (counts and money are heavy-tailed) and
    standardised, then clustered with Spark ML's distributed k-means.
    Segments are numbered by ascending mean spend so numbering is stable
    across runs.  Returns buyer_id, segment, and the three raw features.
    """
    rfm = buyer_rfm_scores(spark, tables, as_of=as_of)
    feats = rfm.select(
        "buyer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"))
    # Scaling, clustering and assignment each read the features; write them
    # once so the order aggregation behind them runs a single time.
    ensure_checkpoint_dir(spark)
    feats = feats.checkpoint()
    if feats.isEmpty():
        return feats.select("buyer_id", F.lit(None).cast("int").alias("segment"), "recency_days",
                            "frequency", "monetary")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    assigned = model.transform(feats)
    # k rows: the clusters' mean log-spend, fetched to number the segments.
    means = assigned.groupBy("cluster").agg(F.avg("m").alias("spend")).collect()
    ranked = sorted(means, key=lambda r: (r["spend"], r["cluster"]))
    segment = F.lit(None).cast("int")
    for position, row in enumerate(ranked):
        segment = F.when(F.col("cluster") == row["cluster"], F.lit(position)).otherwise(segment)
    return assigned.select("buyer_id", segment.alias("segment"), "recency_days", "frequency",
                           "monetary")


def territory_monthly_sales(spark: SparkSession, tables: TablesLike, until=None) -> DataFrame:
    """Sales per territory and calendar month, months without orders filled with 0.

    Every series ends with the last month of all territories, so one that
    stopped ordering goes on with zeros.
    """
    t = open_tables(spark, tables)
    orders = orders_with_territory(t, ["order_date", "subtotal"])
    if until is not None:
        orders = orders.where(F.col("order_date") < F.lit(until).cast("timestamp_ntz"))
    monthly = orders.groupBy("territory_name", month_start("order_date").alias("month_start")).agg(
        F.sum("subtotal").cast("double").alias("sales"))
    # One row for each territory from here on; its months are looked up, not joined.
    spans = monthly.groupBy("territory_name").agg(
        F.min("month_start").alias("first"), F.max("month_start").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month_start", "sales"))).alias("by_month"))
    spans = spans.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    return (spans.select("territory_name", "by_month", months)
            .select("territory_name", "month_start", F.coalesce(F.expr("by_month[month_start]"), F.lit(0.0)).alias("sales")))


def territory_sales_forecast(spark: SparkSession, tables: TablesLike, horizon: int = 6,
                             until=None) -> DataFrame:
    """Forecast each territory's sales for the ``horizon`` months after its history.

    A least-squares linear trend per territory over its monthly series
    (months numbered from the first), fitted in closed form from per-group
    sums, so the fit is one aggregation however long the history.
    ``until`` cuts the history (exclusive) to hold out later months.
    Returns territory_name, month_start, forecast_sales, trend_per_month and
    history_months.
    """
    series = territory_monthly_sales(spark, tables, until)
    first = F.min("month_start").over(Window.partitionBy("territory_name"))
    x = F.months_between(F.col("month_start"), F.col("first")).cast("double")
    pts = series.withColumn("first", first).withColumn("x", x)
    fit = pts.groupBy("territory_name", "first").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("sales").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("sales")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom == 0, F.lit(0.0)).otherwise(
        (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    step = F.col("n") + F.col("h")
    return ahead.select(
        "territory_name",
        F.add_months(F.col("first"), step.cast("int")).alias("month_start"),
        (F.col("intercept") + F.col("slope") * step.cast("double")).alias("forecast_sales"),
        F.col("slope").alias("trend_per_month"),
        F.col("n").cast("int").alias("history_months"))


PASS_FEATURES = ("prior_attempts", "prior_mean_grade", "prior_pass_share", "has_history",
                 "course_prior_attempts", "course_prior_best", "course_sections")


def pass_features(spark: SparkSession, tables: TablesLike, pass_mark: int = 6) -> DataFrame:
    """One row per enrolment attempt with features from the student's earlier terms.

    Features use only terms strictly before the attempt's term, as known
    when the term starts: attempts, mean grade and share passed overall,
    attempts and best grade on the same course, plus the number of teaching
    sections of the course in the attempt's term.  ``passed`` is the
    recorded outcome (NULL when the grade is missing).

    Attempts are first summed per (student, term) and per (student, course,
    term); the running totals over terms are windows over those few rows per
    student, so a student with a very large history costs a handful of rows
    in the window, and the per-attempt rows are only joined back.
    """
    t = open_tables(spark, tables)
    # Repeated rows are the same attempt, and course codes differ in case and blanks.
    e = (t["enrolment"].where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
         .withColumn("course_id", F.upper(F.trim("course_id"))).distinct())
    passed = (F.col("grade") >= F.lit(pass_mark)).cast("long")
    per_term = e.groupBy("student_id", "term").agg(
        F.count("grade").alias("n"), F.sum("grade").alias("s"), F.sum(passed).alias("p"))
    earlier = Window.partitionBy("student_id").orderBy("term").rowsBetween(
        Window.unboundedPreceding, -1)
    per_term = per_term.select(
        "student_id", "term",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("prior_attempts"),
        F.sum("s").over(earlier).alias("__s"), F.sum("p").over(earlier).alias("__p"))
    per_course = e.groupBy("student_id", "course_id", "term").agg(
        F.count("grade").alias("n"), F.max("grade").alias("best"))
    earlier_course = Window.partitionBy("student_id", "course_id").orderBy("term").rowsBetween(
        Window.unboundedPreceding, -1)
    per_course = per_course.select(
        "student_id", "course_id", "term",
        F.coalesce(F.sum("n").over(earlier_course), F.lit(0)).cast("double")
        .alias("course_prior_attempts"),
        F.max("best").over(earlier_course).cast("double").alias("course_prior_best"))
    sections = (t["teaching"].where(F.col("course_id").isNotNull())
                .groupBy("course_id", "term").agg(F.count(F.lit(1)).cast("double")
                                                  .alias("course_sections")))
    feats = (e.select("student_id", "course_id", "term", "recorded_at", "grade",
                      (F.col("grade") >= F.lit(pass_mark)).alias("passed"))
             .join(per_term, ["student_id", "term"])
             .join(per_course, ["student_id", "course_id", "term"])
             .join(sections, ["course_id", "term"], "left"))
    prior_n = F.col("prior_attempts")
    return feats.select(
        "student_id", "course_id", "term", "recorded_at", "grade", "passed",
        "prior_attempts",
        F.when(prior_n > 0, F.col("__s") / prior_n).otherwise(F.lit(0.0)).alias("prior_mean_grade"),
        F.when(prior_n > 0, F.col("__p") / prior_n).otherwise(F.lit(0.0)).alias("prior_pass_share"),
        (prior_n > 0).cast("double").alias("has_history"),
        "course_prior_attempts",
        F.coalesce("course_prior_best", F.lit(-1.0)).alias("course_prior_best"),
        F.coalesce("course_sections", F.lit(0.0)).alias("course_sections"))


def student_pass_prediction(spark: SparkSession, tables: TablesLike, holdout_from: str = "2025-1",
                            pass_mark: int = 6) -> DataFrame:
    """Predict pass/fail of attempts from earlier grades; held out by term.

    A logistic regression is trained on attempts with a recorded grade in
    terms before ``holdout_from`` and applied to the attempts of that term
    and later.  Returns the held-out attempts with pass_probability,
    predicted and (where known) the recorded outcome ``passed``.
    """
    ensure_checkpoint_dir(spark)
    # Fitting and scoring both read the features: compute the windows once.
    feats = pass_features(spark, tables, pass_mark).checkpoint()
    train = feats.where((F.col("term") < F.lit(holdout_from)) & F.col("passed").isNotNull())
    train = train.withColumn("label", F.col("passed").cast("double"))
    held = feats.where(F.col("term") >= F.lit(holdout_from))
    if train.isEmpty():
        # Nothing to learn from: the held-out attempts come back unscored.
        return held.select("student_id", "course_id", "term", "recorded_at",
                           F.lit(None).cast("double").alias("pass_probability"),
                           F.lit(None).cast("boolean").alias("predicted"), "passed")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(PASS_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(held)
    return scored.select(
        "student_id", "course_id", "term", "recorded_at",
        vector_to_array("probability")[1].cast(T.DoubleType()).alias("pass_probability"),
        (F.col("prediction") == 1.0).alias("predicted"), "passed")


REORDER_FEATURES = ("recent", "last_year", "ever", "since_last", "since_first", "pace", "overdue")


def reorder_history(orders: DataFrame, cutoffs: list[dt.datetime], days: int) -> DataFrame:
    """Per buyer and moment in ``cutoffs``: features of the orders before it, and whether one followed within ``days`` days.

    All moments are worked out in one aggregation over ``orders`` (buyer_id,
    order_date).  Buyers without an order before a moment have no row for it.
    """
    columns = []
    for at, cutoff in enumerate(cutoffs):
        ago = F.timestamp_diff("SECOND", F.col("order_date"), F.lit(cutoff).cast("timestamp_ntz")) / 86_400.0
        before = F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz")
        columns.append(F.struct(
            F.lit(at).alias("cutoff"), F.count_if(before & (ago <= days)).alias("n_recent"), F.count_if(before & (ago <= 365)).alias("n_year"), F.count_if(before).alias("n"),
            F.min(F.when(before, ago)).alias("last"), F.max(F.when(before, ago)).alias("first"),
            (F.count_if(~before & (ago > -days)) > 0).alias("ordered")).alias(f"at{at}"))
    rows = (orders.groupBy("buyer_id").agg(*columns).select("buyer_id", F.inline(F.array(*[f"at{at}" for at in range(len(cutoffs))])))
            .where("n > 0"))
    return rows.select("buyer_id", "cutoff", "ordered", F.log1p("n_recent").alias("recent"), F.log1p("n_year").alias("last_year"), F.log1p("n").alias("ever"),
                       F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"), F.log(F.col("n") / (F.col("first") + 30)).alias("pace"),
                       (F.col("last") / (F.col("first") / F.col("n") + 30)).alias("overdue"), ((F.col("n_year") + 0.3) / (365.0 + days)).alias("rate"))


def buyer_reorder_chance(spark: SparkSession, tables: TablesLike, as_of=dt.datetime(2026, 1, 1), days: int = 90, lessons: int = 4) -> DataFrame:
    """How likely each buyer is to order again within ``days`` days of ``as_of``.

    The job looks back at ``lessons`` earlier moments, each ``days`` days apart, and
    learns from who did order after them (logistic regression on how often, how
    lately and how regularly a buyer had ordered).  Orders at or after ``as_of``
    are never read.  Where all or none of the buyers ordered, there is nothing to
    learn, and the chance follows from the buyer's orders of the last year alone.
    """
    ensure_checkpoint_dir(spark)
    orders = open_tables(spark, tables)["order_header"].where(F.col("order_date") < F.lit(as_of).cast("timestamp_ntz")).select("buyer_id", "order_date")
    history = reorder_history(orders, [as_of - dt.timedelta(days=days * back) for back in range(lessons + 1)], days).checkpoint()
    last = orders.groupBy("buyer_id").agg(F.max("order_date").alias("last_order"))
    now, past = history.where("cutoff = 0"), history.where("cutoff > 0").withColumn("label", F.col("ordered").cast("double"))
    if past.select("label").distinct().count() == 2:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(REORDER_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
        ]).fit(past)
        chances = model.transform(now).select("buyer_id", vector_to_array("probability")[1].alias("reorder_chance"))
    else:
        chances = now.select("buyer_id", (1 - F.exp(-F.col("rate") * days)).alias("reorder_chance"))
    return last.join(chances, "buyer_id")
