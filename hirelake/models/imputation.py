"""Models that impute missing posting attributes: pay, remote work and required experience.

Each model trains on labeled postings outside the holdout set, scores all postings, and is evaluated
on the holdout set. For reproducibility, outputs are rounded to a precision much coarser than the
floating-point error caused by the ordering of distributed sums.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    expr,
    floor,
    get,
    greatest,
    lit,
    ln,
    percentile_approx,
    try_divide,
    when,
)

from hirelake.functions.experience import NOT_FOUND
from hirelake.functions.text import name_key
from hirelake.models.features import (
    NUM_HASHED_FEATURES,
    EvaluationResult,
    build_examples,
    array_tokens,
    column_tokens,
    extract_words,
)
from hirelake.operators.ordering import with_running_total
from hirelake.operators.quantiles import exact_quantiles
from hirelake.plans.postings import with_annual_pay, with_experience_range
from hirelake.schemas import EDUCATION_COLUMN, MIN_YEARS_COLUMN

# The loss is quadratic for log-pay residuals up to this threshold and linear beyond it.
HUBER_DELTA = 0.25
IRLS_ITERATIONS = 2
LOG_PAY_DIGITS = 4
PROBABILITY_DIGITS = 6
# Roughly the number of passes over the training data.
MAX_ITERATIONS = 30


def _posting_tokens() -> Column:
    """Build feature tokens for a posting's title, employment type, skills and education."""
    return concat(
        array_tokens("title", extract_words("job_title")),
        array_tokens("skill", col("skills")),
        column_tokens(
            employment=name_key("employment_type"), education=col(EDUCATION_COLUMN)
        ),
    )


def estimate_salaries(
    silver: DataFrame, features: int = NUM_HASHED_FEATURES
) -> EvaluationResult:
    """Predict `estimated_salary` for every posting using ridge regression on log pay.

    Huber loss limits the influence of outliers, such as pay reported for the wrong period. The
    metric is median absolute error, compared with a baseline that predicts the training median.
    """
    context_tokens = column_tokens(
        years=col(MIN_YEARS_COLUMN),
        remote=col("is_remote"),
        employer=name_key("employer_name"),
        state=name_key("state"),
        city=concat_ws("/", name_key("state"), name_key("city")),
    )
    actual_salary = when(col("mid_salary_annual") > 0, col("mid_salary_annual"))
    postings = with_annual_pay(silver).withColumn("actual_salary", actual_salary)
    examples = build_examples(
        postings, "actual_salary", concat(_posting_tokens(), context_tokens), features
    )
    train_df = examples.filter("NOT held_out AND actual_salary IS NOT NULL")

    summary = exact_quantiles(train_df, [], "actual_salary", {"median": 0.5}).first()
    median = lit(summary["median"] if summary else None).cast("double")
    scored = examples.withColumn("prediction", lit(0.0))
    if summary:
        labeled = train_df.withColumn("label", ln("actual_salary") - ln(median))
        scored = _fit_huber_regression(labeled, penalty=1 / summary["count"]).transform(
            examples
        )
    estimate = median * exp(F.round("prediction", LOG_PAY_DIGITS))
    predictions = scored.select(
        "job_id", "held_out", "actual_salary", estimate.alias("estimated_salary")
    )

    def median_absolute_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(prediction - col("actual_salary")), 0.5)

    metrics = predictions.filter("held_out").agg(
        count("actual_salary").alias("held_out_postings"),
        median_absolute_error(col("estimated_salary")).alias("median_error"),
        median_absolute_error(median).alias("baseline_median_error"),
    )
    return EvaluationResult(predictions, metrics)


def _fit_huber_regression(labeled: DataFrame, penalty: float) -> LinearRegressionModel:
    """Fit a Huber regression by iteratively reweighted least squares from zero predictions."""
    regression = LinearRegression(
        regParam=penalty,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        weightCol="weight",
    )
    abs_residual = F.abs(col("label") - col("prediction"))
    weight = HUBER_DELTA / greatest(abs_residual, lit(HUBER_DELTA))
    scored = labeled.withColumn("prediction", lit(0.0))
    for _ in range(IRLS_ITERATIONS):
        model = regression.fit(scored.withColumn("weight", weight).drop("prediction"))
        scored = model.transform(labeled)
    return model


def predict_remote(
    postings: DataFrame, features: int = NUM_HASHED_FEATURES
) -> EvaluationResult:
    """Predict each posting's `remote_probability` by logistic regression on title and description.

    The probability is null unless the training set contains both classes. The metric is the area
    under the ROC curve.
    """
    tokens = concat(
        array_tokens("title", extract_words("job_title")),
        extract_words("job_description"),
    )
    examples = build_examples(postings, "is_remote", tokens, features)
    train_df = examples.filter("NOT held_out AND is_remote IS NOT NULL")

    scored = examples
    probability = lit(None).cast("double")
    if train_df.select("is_remote").distinct().count() == 2:
        labeled = train_df.withColumn("label", col("is_remote").cast("double"))
        scored = _build_classifier().fit(labeled).transform(examples)
        probability = F.round(vector_to_array("probability")[1], PROBABILITY_DIGITS)
    predictions = scored.select(
        "job_id", "held_out", "is_remote", probability.alias("remote_probability")
    )
    return EvaluationResult(
        predictions, _area_under_roc(predictions.filter("held_out"))
    )


def _build_classifier() -> LogisticRegression:
    return LogisticRegression(
        regParam=1e-3, standardization=False, maxIter=MAX_ITERATIONS
    )


def _area_under_roc(predictions: DataFrame) -> DataFrame:
    counts = (
        predictions.filter("remote_probability IS NOT NULL")
        .groupBy("remote_probability")
        .agg(
            expr("count_if(is_remote) AS remote"),
            expr("count_if(NOT is_remote) AS other"),
        )
    )
    cumulative_counts = with_running_total(
        counts, [], ["remote_probability"], col("other")
    )
    concordant_pairs = F.sum(col("remote") * (col("running_total") - col("other") / 2))
    return cumulative_counts.agg(
        F.sum(col("remote") + col("other")).alias("held_out_postings"),
        try_divide(
            concordant_pairs, F.sum("remote").cast("double") * F.sum("other")
        ).alias("auc"),
    )


def predict_experience_range(
    silver: DataFrame, features: int = NUM_HASHED_FEATURES
) -> EvaluationResult:
    """Compute `predicted_range` per posting from title, employment type, pay, skills and education.

    The metric is accuracy, compared with a baseline that predicts the most frequent training class.
    """
    pay_band = floor(ln(coalesce("mid_salary_annual", "min_salary_annual")) * 10)
    tokens = concat(_posting_tokens(), column_tokens(pay=pay_band))
    postings = with_annual_pay(with_experience_range(silver))
    examples = build_examples(postings, "experience_range", tokens, features)
    has_label = col("experience_range") != NOT_FOUND
    train_df = examples.filter(has_label & ~col("held_out"))

    class_counts = dict(train_df.groupBy("experience_range").count().collect())
    sorted_classes = lit(
        sorted(class_counts, key=lambda label: (-class_counts[label], label))
    )
    classes = sorted_classes.cast("array<string>")
    scored = examples.withColumn("prediction", lit(0.0))
    if len(class_counts) > 1:
        label = array_position(classes, col("experience_range")) - 1
        scored = (
            _build_classifier()
            .fit(train_df.withColumn("label", label))
            .transform(examples)
        )
    predicted_range = get(classes, col("prediction").cast("int")).alias(
        "predicted_range"
    )
    predictions = scored.select(
        "job_id", "held_out", "experience_range", predicted_range
    )

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("experience_range")).cast("int"))

    metrics = predictions.filter(has_label & col("held_out")).agg(
        count("*").alias("held_out_postings"),
        accuracy(col("predicted_range")).alias("accuracy"),
        accuracy(get(classes, 0)).alias("baseline_accuracy"),
    )
    return EvaluationResult(predictions, metrics)
