"""Distributed, model-agnostic LIME explanations for text.

Scoring each variant (perturbed text) in full would tokenize and join every word thousands of times.
When a model's inputs are additive over whitespace-delimited segments, only the distinct fragments
of those segments are scored. Other models and scorers receive one row per variant. In both cases,
texts are scored in the task that renders them, and only the aggregated sums are shuffled.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from penprint.explain.sampling import Sampling, Variants, spell
from penprint.explain.scorers import PlainScorer, Scorer
from penprint.explain.surrogate import fit_surrogate
from penprint.functions import tokens
from penprint.functions.numeric import stable_sum
from penprint.models.base import Classifier, Explainable, to_probabilities
from penprint.sources.workspace import materialize

N_FEATURES = 6

_FEATURES_PER_TASK = 100_000
_RENDERED_PIECES_PER_TASK = 2_000_000
# Number of rendering tasks whose scores one downstream task can collect and sort in memory.
_RENDERERS_PER_TASK = 16
_ARRAY_TYPES = (list, np.ndarray, pa.Array)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "case_id": pa.int64(),
        "stretch": pa.int32(),
        "fragment": pa.int32(),
        "text": pa.string(),
    }
)
_VARIANT_SCHEMA = pa.schema(
    {
        "case_id": pa.int64(),
        "variant": pa.int32(),
        "n_features": pa.int32(),
        "n_kept": pa.int32(),
        "variant_text": pa.string(),
        "weight": pa.float64(),
        "p_true": pa.float64(),
    }
)
_EXPLANATION_SCHEMA = pa.schema(
    {
        "case_id": pa.int64(),
        "rank": pa.int32(),
        "label": pa.int64(),
        "label_prob": pa.float64(),
        "feature": pa.string(),
        "feature_weight": pa.float64(),
        "supports": pa.bool_(),
        "model_intercept": pa.float64(),
        "model_prediction": pa.float64(),
        "model_r2": pa.float64(),
    }
)


def is_feature(token: Column) -> Column:
    """Return whether a token can be masked in an explanation, i.e. is not punctuation."""
    return ~tokens.is_punctuation(token)


def extract_features(text: Column | str) -> Column:
    """Return the distinct non-punctuation tokens, preserving case and order of appearance."""
    return F.filter(array_distinct(tokens.full_tokens(text)), is_feature)


def _map_cases(
    cases_df: DataFrame, func: Callable[[Mapping], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each row. It yields dicts of columns; scalars are repeated for every row."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for columns in func(batch.slice(i, 1).to_pylist()[0]):
                    is_array = {
                        k: isinstance(v, _ARRAY_TYPES) for k, v in columns.items()
                    }
                    n_rows = max(len(v) for k, v in columns.items() if is_array[k])
                    arrays = {
                        k: v if is_array[k] else [v] * n_rows
                        for k, v in columns.items()
                    }
                    yield pa.RecordBatch.from_pydict(arrays, schema)

    return cases_df.mapInArrow(map_batches, from_arrow_schema(schema))


def _build_case_inputs(
    model: Explainable, texts_df: DataFrame, key_col: str, sampling: Sampling
) -> DataFrame:
    """Return one row per text that has features, with the model inputs for each of its fragments."""
    segments = tokens.spaced_runs("text") if model.inputs_add_up else array("text")
    cases_df = texts_df.select(
        col(key_col).cast("long").alias("case_id"),
        extract_features("text").alias("features"),
        transform(segments, tokens.text_pieces).alias("stretches"),
    )
    cases_df = materialize(cases_df).where(size("features") > 0)
    # Rows are small but compute-heavy, so size partitions by estimated cost and shard long texts.
    n_pieces_sql = f"size(pieces) * least(pow(2, size(pieces)), {sampling.n_variants})"
    cost = expr(f"aggregate(stretches, 0D, (sum, pieces) -> sum + {n_pieces_sql})")
    cost /= _RENDERED_PIECES_PER_TASK
    n_features, total_cost = cases_df.agg(F.sum(size("features")), F.sum(cost)).first()
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    n_renderers = int(total_cost or 0)
    n_tasks = max(
        parallelism,
        (n_features or 0) // _FEATURES_PER_TASK,
        n_renderers // _RENDERERS_PER_TASK,
    )

    def generate_fragments(case: Mapping) -> Iterator[dict]:
        for columns in Variants(case, sampling).fragments(
            case["share"], case["n_shares"]
        ):
            yield columns | {"case_id": case["case_id"]}

    shards_df = (
        cases_df.withColumn("n_shares", least(ceil(cost), lit(sampling.n_variants)))
        .withColumn("share", expr("explode(sequence(0, n_shares - 1))"))
        .repartition(max(n_tasks, n_renderers), "case_id", "share")
    )
    segment_keys = ["case_id", "stretch"]
    entries = collect_list(struct("fragment", "value"))
    inputs_df = (
        model.text_inputs(_map_cases(shards_df, generate_fragments, _FRAGMENT_SCHEMA))
        .groupBy(*segment_keys, "slot", "fragment")
        .agg(stable_sum(col("value")).alias("value"))
        .repartition(n_tasks, "case_id")
        .groupBy(*segment_keys, "slot")
        .agg(entries["fragment"].alias("fragments"), entries["value"].alias("values"))
        .groupBy("case_id")
        .agg(
            collect_list(struct("stretch", "slot", "fragments", "values")).alias(
                "inputs"
            )
        )
    )
    joined_df = cases_df.repartition(n_tasks, "case_id").join(
        inputs_df.hint("merge"), "case_id", "left"
    )
    return joined_df.withColumn("inputs", coalesce(sort_array("inputs"), array()))


def score_variants(
    model: Classifier,
    texts_df: DataFrame,
    key_col: str,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Return the variants used to explain each text, with their rendered text, weight and p_true."""
    combine = model.combiner()

    def render_variants(case: Mapping) -> Iterator[dict]:
        variants = Variants(case, sampling)
        masks = variants.masks
        columns = {
            "variant": np.arange(len(masks)),
            "n_kept": masks.sum(axis=1),
            "weight": variants.weights,
            "p_true": to_probabilities(
                combine(variants.sum_inputs(case["inputs"]), len(masks))
            ),
        }
        constants = {"case_id": case["case_id"], "n_features": len(variants.features)}
        pieces, offset = [
            piece for segment in variants.stretches for piece in segment
        ], 0
        for rendered in spell(pieces, variants.features, masks):
            batch = {
                name: values[offset : offset + len(rendered)]
                for name, values in columns.items()
            }
            yield constants | batch | {"variant_text": rendered}
            offset += len(rendered)

    cases_df = _build_case_inputs(model, texts_df, key_col, sampling)
    return _map_cases(cases_df, render_variants, _VARIANT_SCHEMA).withColumnRenamed(
        "case_id", key_col
    )


def explain(
    model: Explainable | Scorer,
    texts_df: DataFrame,
    key_col: str,
    n_features: int = N_FEATURES,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Explain each text's predicted label using its `n_features` most informative words.

    `model` is any model from this library, or a `Scorer` function, which is treated as a black box.
    `texts_df` must have a `text` column and a unique integer key in `key_col`.

    Returns one row per text and selected feature, ranked by absolute feature_weight. `supports` is
    true when the weight is positive, and the model_ columns describe the surrogate model. Texts
    without features produce no rows.
    """
    model = model if isinstance(model, Explainable) else PlainScorer(model)
    predict = model.responder()

    def explain_case(case: Mapping) -> Iterator[dict]:
        variants = Variants(case, sampling)
        label, response = predict(
            variants.sum_inputs(case["inputs"]), len(variants.masks)
        )
        fit = fit_surrogate(variants.masks, response, variants.weights, n_features)
        weights = {
            variants.features[i]: w
            for i, w in zip(fit.chosen, fit.coefficients.tolist())
        }
        ranked = sorted(weights, key=lambda feature: (-abs(weights[feature]), feature))
        yield {
            "case_id": case["case_id"],
            "rank": np.arange(len(ranked)) + 1,
            "label": label,
            "label_prob": response[0],
            "feature": ranked,
            "feature_weight": [weights[feature] for feature in ranked],
            "supports": [weights[feature] > 0 for feature in ranked],
            "model_intercept": fit.intercept,
            "model_prediction": fit.intercept + fit.coefficients.sum(),
            "model_r2": fit.r2,
        }

    cases_df = _build_case_inputs(model, texts_df, key_col, sampling)
    explanations_df = _map_cases(cases_df, explain_case, _EXPLANATION_SCHEMA)
    return model.name_classes(explanations_df).withColumnRenamed("case_id", key_col)
