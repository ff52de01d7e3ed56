"""Explanation reports: token highlights, global summaries and single-word ablation effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from penprint.explain.explainer import extract_features, is_feature
from penprint.functions import tokens
from penprint.functions.arrays import count_terms
from penprint.functions.numeric import logistic, stable_sum
from penprint.models.linear import AdditiveModel


def token_spans(texts_df: DataFrame, key_col: str) -> DataFrame:
    """Return each token with its pos, and its char_start (1-based) and char_length in code points."""
    pieces_df = texts_df.select(
        key_col, posexplode(tokens.text_pieces("text")).alias("piece", "token")
    )
    running_window = (
        Window.partitionBy(key_col)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("token")
    is_token = tokens.has_tokens(col("token"))
    return pieces_df.select(
        key_col,
        count_if(is_token).over(running_window).cast("int").alias("pos"),
        "token",
        (F.sum(length).over(running_window) - length + 1)
        .cast("int")
        .alias("char_start"),
        length.alias("char_length"),
    ).filter(is_token)


def highlight(
    texts_df: DataFrame, explanations_df: DataFrame, key_col: str
) -> DataFrame:
    """Return `token_spans` of explained texts, with feature_weight and supports on selected tokens."""
    selected_df = explanations_df.select(
        key_col, col("feature").alias("token"), "feature_weight", "supports"
    )
    spans_df = token_spans(texts_df.filter(size(extract_features("text")) > 0), key_col)
    return spans_df.join(selected_df, [key_col, "token"], "left").select(
        *spans_df.columns, *selected_df.columns[2:]
    )


def summarize_words(
    texts_df: DataFrame, explanations_df: DataFrame, key_col: str
) -> DataFrame:
    """Aggregate occurrence, selection and support counts and mean weight by predicted label and feature."""
    weight_map = map_from_entries(collect_list(struct("feature", "feature_weight")))
    cases_df = (
        explanations_df.groupBy(key_col, "label")
        .agg(weight_map.alias("weights"))
        .join(texts_df, key_col)
    )
    features_df = cases_df.select(
        "label", "weights", explode(extract_features("text")).alias("feature")
    )
    weight = try_element_at("weights", "feature")
    return features_df.groupBy("label", "feature").agg(
        count("*").alias("n_cases"),
        count(weight).alias("n_chosen"),
        count_if(weight > 0).alias("n_supports"),
        try_divide(stable_sum(weight), count(weight)).alias("mean_weight"),
    )


def compute_ablation_effects(
    model: AdditiveModel, texts_df: DataFrame, key_col: str
) -> DataFrame:
    """Compute each text's label probability with each feature removed, and whether the label flips.

    Removing a token subtracts its contribution from the margin, so each text is scored only once.
    """
    if model.preparation.tokenizer != "full" or model.preparation.joins_tokens:
        raise ValueError(
            "removal effects need a model whose terms are single full tokens"
        )
    token = col("feature")
    contribution = col("n") * coalesce("weight", lit(0.0))
    token_counts = inline(count_terms(tokens.full_tokens("text"))).alias("feature", "n")
    # Tokens removed by preprocessing are out of vocabulary, so they have no weight.
    term = tokens.lower_case(token)
    if model.preparation.stem:
        term = get(model.preparation.terms(token), 0)
    weighted_df = model.weigh(
        texts_df.select(key_col, token_counts).withColumn("term", term)
    )
    effect = when(is_feature(token), struct(token, contribution.alias("share")))
    cases_df = weighted_df.groupBy(key_col).agg(
        (stable_sum(contribution) + model.intercept).alias("margin"),
        collect_list(effect).alias("features"),
    )
    margin = col("margin")
    label = margin > model.threshold
    ablated_margin = margin - col("share")
    label_sign = when(label, 1.0).otherwise(-1.0)
    return cases_df.select(key_col, margin, inline("features")).select(
        key_col,
        token,
        label.alias("label"),
        logistic(label_sign * margin).alias("label_prob"),
        logistic(label_sign * ablated_margin).alias("prob_without"),
        (label != (ablated_margin > model.threshold)).alias("flips"),
    )
