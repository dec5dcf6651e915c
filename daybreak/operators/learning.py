"""Root cause classifier trained on past external analyses, so that not every break needs an external call."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr

from daybreak.functions.expressions import to_columns, string_literals
from daybreak.operators.joins import lookup_join
from daybreak.policy import ROOT_CAUSES
from daybreak.sources.scratch import checkpoint_with_count

_QUANTITY_RATIO = "round(try_divide(greatest(internal_qty, custodian_qty), least(internal_qty, custodian_qty)), 2)"

# Binary features of a break. None uses data from after the break date.
FEATURES = {
    "only_in_book": "break_type = 'MISSING_IN_CUSTODIAN'",
    "only_at_custodian": "break_type = 'MISSING_IN_INTERNAL'",
    "holding_has_pending": "pending_sizes[0] IS NOT NULL",
    "size_of_pending": "array_contains(pending_sizes, abs(qty_diff))",
    "size_of_settled": "array_contains(settled_sizes, abs(qty_diff))",
    "offset_elsewhere": "offsetting",
    "slipped_digit": f"{_QUANTITY_RATIO} IN (10, 100, 1000)",
    "split_ratio": f"{_QUANTITY_RATIO} IN (2, 3, 4, 5)",
    "no_rate": "fx_missing",
    "no_price": "price_missing",
    "suspect_price": "price_bad",
}

MAX_DEPTH = 8
MIN_LEAF_FRACTION = 0.002


def with_features(breaks: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to ``breaks``, which must already have the evidence flags."""

    def trade_sizes_expr(status: str) -> str:
        status_filter = f"FILTER (WHERE status = '{status}')"
        net_quantity = (
            f"abs(sum(IF(side = 'BUY', quantity, -quantity)) {status_filter})"
        )
        return f"array({net_quantity}, min(quantity) {status_filter}, max(quantity) {status_filter})"

    trade_sizes_df = trades.groupBy(
        expr("feed_date AS run_date"), "pool_id", "security_id"
    ).agg(
        *to_columns(
            f"{trade_sizes_expr('PENDING')} AS pending_sizes",
            f"{trade_sizes_expr('SETTLED')} AS settled_sizes",
        )
    )
    # A holding booked to the wrong pool or under a malformed ID produces two breaks with opposite signs.
    offset_keys = ["run_date", "plain_id", "size"]
    keyed_df = breaks.selectExpr(
        "*", "upper(trim(security_id)) AS plain_id", "abs(qty_diff) AS size"
    )
    offsets_df = keyed_df.groupBy(*offset_keys).agg(
        expr("min(qty_diff) < 0 AND max(qty_diff) > 0 AS offsetting")
    )
    return lookup_join(
        lookup_join(keyed_df, trade_sizes_df, ["run_date", "pool_id", "security_id"]),
        offsets_df,
        offset_keys,
    ).selectExpr(
        *breaks.columns,
        *(f"IF({condition}, 1D, 0D) AS {name}" for name, condition in FEATURES.items()),
    )


def train(labelled_df: DataFrame) -> PipelineModel | None:
    """Fit a decision tree that predicts ``root_cause`` from break features, or return None for empty input.

    Breaks are first aggregated to a count per feature combination and label. This bounds the training
    set size, and the integer weights make the fit independent of partitioning.
    """
    weighted_df, row_count = checkpoint_with_count(
        labelled_df.groupBy(*FEATURES, "root_cause")
        .agg(expr("CAST(count(*) AS DOUBLE) AS weight"))
        .selectExpr(
            "*",
            f"CAST(array_position(array({string_literals(ROOT_CAUSES)}), root_cause) - 1 AS DOUBLE) AS label",
        )
    )
    if not row_count:
        return None

    def as_categorical(name: str, num_values: int):
        return col(name).alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_values}}
        )

    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=MAX_DEPTH,
            minWeightFractionPerNode=MIN_LEAF_FRACTION,
            seed=0,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_root_cause",
            labels=list(ROOT_CAUSES),
        ),
    ]
    training_df = weighted_df.select(
        *(as_categorical(name, 2) for name in FEATURES),
        as_categorical("label", len(ROOT_CAUSES)),
        "weight",
    )
    return Pipeline(stages=stages).fit(training_df)


def predict(model: PipelineModel | None, breaks: DataFrame) -> DataFrame:
    """Add ``predicted_root_cause`` and its ``confidence`` to breaks with features."""
    if model is None:
        return breaks.selectExpr(
            "*", "'UNKNOWN' AS predicted_root_cause", "0D AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(breaks).select(
        *breaks.columns, "predicted_root_cause", confidence
    )


def evaluate_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute the accuracy of the model, the rules and a majority-class baseline on labelled predictions."""
    label_counts_df = predictions_df.groupBy("root_cause").agg(
        *to_columns(
            "count(*) AS breaks",
            "count_if(predicted_root_cause = root_cause) AS by_model",
            "count_if(rule_root_cause = root_cause) AS by_rules",
        )
    )
    return label_counts_df.agg(
        *to_columns(
            "coalesce(sum(breaks), 0) AS labelled_breaks",
            "sum(by_model) / sum(breaks) AS model_accuracy",
            "sum(by_rules) / sum(breaks) AS rules_accuracy",
            "max(breaks) / sum(breaks) AS commonest_label_share",
        )
    )
