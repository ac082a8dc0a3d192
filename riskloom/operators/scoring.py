"""Score requests with a model and build the responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from riskloom.functions.columns import alias_columns
from riskloom.functions.verdicts import (
    FRAUD,
    is_flagged,
    prediction,
    risk_level,
    verdict_columns,
)
from riskloom.operators.importance import N_FACTORS, risk_factors
from riskloom.operators.metrics import compute_classification_metrics
from riskloom.operators.payloads import parse_payloads
from riskloom.operators.requests import build_imputed_features, filter_valid_requests
from riskloom.operators.splits import filter_labelled
from riskloom.operators.trees import TreeModel
from riskloom.schemas import RESPONSE, TEXT, record
from riskloom.sources.scratch import stage
from riskloom.sources.tables import create_small_table

REQUEST_KEYS = ("request_id", "transaction_id")


def with_prediction(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the unrounded ``probability``, the ``prediction`` and the ``risk_level``."""
    probability = col("probability")
    prediction_columns = {
        "prediction": prediction(probability),
        "risk_level": risk_level(probability),
    }
    return features_df.withColumn("probability", model.probability()).withColumns(
        prediction_columns
    )


def evaluate_models(features_df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Compute classification metrics on the labelled rows for each ``model_name``.

    Every model gets an output row, even when there are no labelled rows.
    """
    scores = array(*(struct(lit(model.name), model.probability()) for model in models))
    model_scores = scores.cast("array<struct<model_name:string,probability:double>>")
    scored_df = stage(
        filter_labelled(features_df).select(inline(model_scores), "is_fraud"), "scores"
    )
    model_names = [(model.name,) for model in models]
    metrics_df = create_small_table(
        features_df.sparkSession, model_names, record(model_name=TEXT)
    ).join(
        compute_classification_metrics(scored_df, ["model_name"]), "model_name", "left"
    )
    return metrics_df.fillna(
        0, metrics_df.drop("roc_auc", "pr_auc", "log_loss").columns
    )


def build_responses(
    features_df: DataFrame,
    model: TreeModel,
    keep: Sequence[str] = REQUEST_KEYS,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Score feature rows and return the ``keep`` columns, verdict fields and ``top_risk_factors``."""
    return features_df.withColumn("probability", model.probability()).select(
        *keep,
        *alias_columns(verdict_columns(col("probability"))),
        risk_factors(model, n_factors).alias("top_risk_factors"),
    )


def answer_requests(
    requests: DataFrame,
    model: TreeModel,
    keep: Sequence[str] = REQUEST_KEYS,
    aligned: bool = False,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Score each valid request independently and return its response. Supports streaming input."""
    passthrough_columns = [name for name in keep if name != "amount"]
    features_df = build_imputed_features(
        filter_valid_requests(requests), passthrough_columns, aligned=aligned
    )
    return build_responses(features_df, model, keep, n_factors)


def count_predictions(responses_df: DataFrame) -> DataFrame:
    """Return a single row with the ``total`` number of responses and their ``fraud_count``."""
    fraud_count = count_if(col("prediction") == FRAUD)
    return responses_df.agg(count("*").alias("total"), fraud_count.alias("fraud_count"))


def score_payloads(
    payloads_df: DataFrame,
    model: TreeModel,
    lenient: bool = False,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Return one row per payload with an ``accepted`` flag and responses or a rejection ``reason``.

    One invalid request rejects its whole batch. An accepted payload has its ``results`` in request
    order, their ``total`` and their ``fraud_count``. Each aggregation group comes from a single
    input row, so its size is bounded by that payload's body.
    """
    keep = ("payload_id", "kind", "item_no", "is_valid", "fault", "transaction_id")
    items_df = parse_payloads(payloads_df, keep[:2], lenient)
    responses_df = build_responses(
        build_imputed_features(items_df, keep), model, keep, n_factors
    )

    item_no = col("item_no")
    is_accepted = bool_and("is_valid")
    indexed_response = struct(item_no, struct(*RESPONSE.names).alias("response"))
    aggregates = {
        "results": sort_array(collect_list(when(item_no > 0, indexed_response)))[
            "response"
        ],
        "total": count(item_no),
        "fraud_count": count_if((item_no > 0) & (col("prediction") == FRAUD)),
    }
    error_message = concat_ws(
        ": ", when(item_no > 0, format_string("item %d", item_no)), "fault"
    )
    return responses_df.groupBy("payload_id", "kind").agg(
        is_accepted.alias("accepted"),
        min_by(error_message, when(~col("is_valid"), item_no)).alias("reason"),
        *(when(is_accepted, value).alias(name) for name, value in aggregates.items()),
    )


def compare_models(
    requests: DataFrame, live_model: TreeModel, candidate_model: TreeModel
) -> DataFrame:
    """Summarize risk level transitions for valid requests from the live to the candidate model."""
    scored_df = build_imputed_features(filter_valid_requests(requests), keep=()).select(
        "amount",
        live_model.probability().alias("now"),
        candidate_model.probability().alias("then"),
    )
    live_score = col("now")
    candidate_score = col("then")
    risk_levels = {
        "live_level": risk_level(live_score),
        "candidate_level": risk_level(candidate_score),
    }
    return scored_df.groupBy(*alias_columns(risk_levels)).agg(
        count("*").alias("request_count"),
        F.sum("amount").alias("amount_sum"),
        count_if(is_flagged(candidate_score) & ~is_flagged(live_score)).alias(
            "newly_flagged"
        ),
        count_if(is_flagged(live_score) & ~is_flagged(candidate_score)).alias(
            "no_longer_flagged"
        ),
    )
