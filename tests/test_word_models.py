"""Tests for the lasso, boosted tree and SVM models against single-node reference solvers."""

import hashlib
from contextlib import closing
from dataclasses import replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest

from penprint.functions.preparation import TextPreprocessor
from penprint.jobs.training import select_best_lasso
from penprint.models import boosting, passes, screening, svm
from penprint.models.boosting import BoostingSettings, fit_boosted_trees
from penprint.models.features import WordFeatures
from penprint.models.histograms import IndexedRows
from penprint.models.lasso import fit_lasso_path
from penprint.models.saved import load_model
from penprint.models.svm_bounds import tighten_bounds
from penprint.models.trees import COUNT_RANGE
from penprint.plans import bayes_sql, classifiers, explanations, inputs, matrices_sql
from penprint.session import run_concurrently
from penprint.sources.store import Table
from penprint.sources.tables import read_table
from tests import archives, by_hand
from tests.compare import collect_sorted_rows, run_sql
from tests.measure import measuring
from tests.shapes import assert_schema_and_unique_keys, collect_validated_rows


class DenseSplit(NamedTuple):
    """The train or test split of the shared-word matrix, in dense form."""

    ids: list[int]
    words: list[str]
    counts: np.ndarray
    labels: np.ndarray


def load_dense_split(data_dir: str, is_train: bool) -> DenseSplit:
    query = f"""
        SELECT tweet_id, word, n, label FROM ({matrices_sql.SHARED_WORD_MATRIX})
        JOIN ({matrices_sql.TRAIN_TEST_SPLIT}) USING (tweet_id, is_train)
        WHERE is_train = {is_train}"""
    tweet_ids, words, counts, labels = zip(*run_sql(query, data_dir)[1])
    ids, first_indices, row_indices = np.unique(
        tweet_ids, return_index=True, return_inverse=True
    )
    words, col_indices = np.unique(np.array(words, dtype=object), return_inverse=True)
    dense = np.zeros((len(ids), len(words)))
    dense[row_indices, col_indices] = counts
    return DenseSplit(
        ids.tolist(), words.tolist(), dense, np.array(labels)[first_indices]
    )


def make_sparse_matvecs(matrix: np.ndarray):
    rows, columns = np.nonzero(matrix)
    values = matrix[rows, columns]
    return (
        lambda weights: np.bincount(rows, values * weights[columns], matrix.shape[0]),
        lambda residuals: np.bincount(
            columns, values * residuals[rows], matrix.shape[1]
        ),
    )


def run_accelerated_proximal_gradient(
    design: np.ndarray, loss_gradient, curvature: float, prox
) -> np.ndarray:
    """Minimise a smooth loss of design @ weights plus a penalty by accelerated proximal gradient."""
    matvec, rmatvec = make_sparse_matvecs(design)
    step_size = 1 / (curvature * rmatvec(design.sum(axis=1)))
    weights = lookahead = np.zeros(design.shape[1])
    for k in range(4_000):
        next_weights = prox(
            lookahead - step_size * rmatvec(loss_gradient(matvec(lookahead))), step_size
        )
        weights, lookahead = next_weights, next_weights + k / (k + 3) * (
            next_weights - weights
        )
    return weights


def to_weight_vector(rows, words) -> np.ndarray:
    weight_by_word = dict(rows)
    assert len(weight_by_word) == len(rows) == len(words) + 1
    return np.array([weight_by_word[word] for word in [*words, "(intercept)"]])


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    analyses = [
        classifiers.lasso_predict,
        classifiers.boosted_trees_predict,
        classifiers.boosted_error_by_tree_count,
        classifiers.svm_predict,
        classifiers.compare_classifiers,
        classifiers.score_new_texts_all_models,
        classifiers.boosted_trees_fit,
    ]

    def run_analysis(analysis):
        df = analysis(spark, sample_dir)
        pdf = df.toPandas()
        assert_schema_and_unique_keys(analysis, df, list(pdf.itertuples(index=False)))
        return pdf

    return dict(
        zip(
            analyses,
            run_concurrently(
                spark, *[partial(run_analysis, analysis) for analysis in analyses]
            ),
        )
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("archive", ["sample", "awkward"])
def test_lasso_objective_matches_reference_at_every_step(spark, data_dirs, archive):
    data_dir = data_dirs[archive]
    _, words, counts, labels = load_dense_split(data_dir, is_train=True)
    design = np.column_stack([counts, np.ones(len(counts))])
    n = len(counts)
    stddevs = design.std(axis=0, ddof=1)
    max_penalty = np.max(np.abs((labels - labels.mean()) @ counts) / (n * stddevs[:-1]))
    path = collect_validated_rows(classifiers.lasso_path, spark, data_dir)
    for step in range(1, 6):
        penalties = max_penalty * 0.01 ** ((step - 1) / 4) * stddevs
        rows = [row for row in path if row[0] == step]
        assert rows[0][2] * stddevs == pytest.approx(penalties)
        weights = to_weight_vector(
            [(word, weight) for _, word, _, weight in rows], words
        )
        ref_weights = run_accelerated_proximal_gradient(
            design,
            lambda margins: (by_hand.logistic(margins) - labels) / n,
            0.25 / n,
            lambda w, step_size, l1=penalties: np.sign(w)
            * np.maximum(np.abs(w) - step_size * l1, 0),
        )
        stacked_weights = np.array([weights, ref_weights])
        losses = np.logaddexp(
            0, np.where(labels, -1, 1) * (stacked_weights @ design.T)
        ).mean(axis=1)
        objective, ref_objective = losses + np.abs(stacked_weights) @ penalties
        assert objective == pytest.approx(ref_objective, rel=0.005)
        assert step > 1 or not weights[:-1].any()


def compute_lasso_objectives(
    counts, labels, penalty, weights
) -> tuple[float, float, np.ndarray]:
    """Return the lasso objective at `weights`, then the reference solver's objective and weights."""
    design = np.column_stack([counts, np.ones(len(counts))])
    n = len(counts)
    penalties = penalty * design.std(axis=0, ddof=1)
    nonzero_cols = design.any(axis=0)
    ref_weights = np.zeros(len(penalties))
    ref_weights[nonzero_cols] = run_accelerated_proximal_gradient(
        design[:, nonzero_cols],
        lambda margins: (by_hand.logistic(margins) - labels) / n,
        0.25 / n,
        lambda w, step_size: np.sign(w)
        * np.maximum(np.abs(w) - step_size * penalties[nonzero_cols], 0),
    )
    stacked_weights = np.array([weights, ref_weights])
    losses = np.logaddexp(
        0, np.where(labels, -1, 1) * (stacked_weights @ design.T)
    ).mean(axis=1)
    return *(losses + np.abs(stacked_weights) @ penalties), ref_weights


@pytest.mark.side_by_side
def test_lasso_bounds_hold_for_fitted_and_interpolated_steps(spark):
    features, (words, counts, labels) = make_noisy_dataset(spark, copies=1)
    path = fit_lasso_path(features, n_steps=40)
    assert all(
        step.upper_bound <= 1.01 * step.lower_bound for step in path.steps.values()
    )
    for step in list(path.steps.values())[::3]:
        weights = to_weight_vector(
            collect_sorted_rows(path.model(step.number).coefficients()), words
        )
        objective, ref_objective, _ = compute_lasso_objectives(
            counts, labels, step.penalty, weights
        )
        assert (
            step.lower_bound - 1e-9 <= ref_objective
            and objective <= step.upper_bound + 1e-9
        )


def test_lasso_working_set_scales_with_nonzero_weights(spark, monkeypatch):
    rng = np.random.default_rng(5)
    counts = rng.poisson(0.3, (3_000, 12))
    labels = counts @ np.linspace(-2, 2, 12) + rng.normal(size=len(counts)) > 0
    words = [f"w{i}" for i in range(12)]
    noise = rng.integers(300, size=(len(counts), 10))
    texts = [
        " ".join([*np.repeat(words, row), *(f"n{k}" for k in noise_ids)])
        for row, noise_ids in zip(counts, noise)
    ]
    to_ml_rows = screening.to_ml_rows
    working_set_sizes = []

    def spy_to_ml_rows(vectors, term_ids):
        working_set_sizes.append(len(term_ids))
        return to_ml_rows(vectors, term_ids)

    monkeypatch.setattr(screening, "to_ml_rows", spy_to_ml_rows)
    monkeypatch.setattr(screening, "ENTRANTS", 3)
    (step,) = fit_lasso_path(
        make_word_features(spark, labels, texts), only=[2]
    ).steps.values()
    assert (
        working_set_sizes[0]
        == 3
        < len(step.weights.term_ids)
        <= max(working_set_sizes)
        <= 24
    )
    assert step.upper_bound <= 1.01 * step.lower_bound


@pytest.mark.side_by_side
def test_selected_lasso_minimises_validation_loss(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("chosen")
    stop_words = inputs.stop_words(spark, sample_dir)
    tweets_df = read_table(spark, sample_dir, "tweets")
    selected = select_best_lasso(
        tweets_df, str(output_dir), inputs.TARGET_AUTHOR, stop_words
    )
    train, test = (load_dense_split(sample_dir, is_train) for is_train in (True, False))
    hash_order = np.argsort(
        [hashlib.md5(f"32984:{i}".encode()).hexdigest() for i in train.ids]
    )
    fit_indices, validation_indices = np.split(hash_order, [4 * len(hash_order) // 5])
    counts = train.counts[fit_indices]
    labels = train.labels[fit_indices]

    def compute_validation_loss(coefficients):
        margins = (
            train.counts[validation_indices] @ coefficients[:-1] + coefficients[-1]
        )
        return np.logaddexp(
            0, np.where(train.labels[validation_indices], -margins, margins)
        ).mean()

    stddevs = counts.std(axis=0, ddof=1)
    abs_gradients = (
        np.abs((labels - labels.mean()) @ counts)[stddevs > 0] / stddevs[stddevs > 0]
    )
    max_penalty = abs_gradients.max() / len(labels)
    assert selected.penalty == pytest.approx(
        max_penalty * 0.01 ** ((selected.step - 1) / 99)
    )
    saved_model = load_model(spark, f"{output_dir}/models/lasso")
    weights = to_weight_vector(
        collect_sorted_rows(saved_model.coefficients()), train.words
    )
    objective, ref_objective, ref_weights = compute_lasso_objectives(
        counts, labels, selected.penalty, weights
    )
    assert objective <= 1.01 * ref_objective and not weights[:-1][stddevs == 0].any()
    assert selected.validation_loss == pytest.approx(compute_validation_loss(weights))
    assert selected.validation_loss <= 1.03 * compute_validation_loss(ref_weights)
    is_correct = (test.counts @ weights[:-1] + weights[-1] > 0) == test.labels
    assert selected.test_accuracy == pytest.approx(is_correct.mean())

    validation_pdf = Table(spark, f"{output_dir}/validation").read().toPandas()
    assert sorted(validation_pdf.step) == list(range(1, 101))
    assert validation_pdf.validation_loss.min() == selected.validation_loss
    assert (validation_pdf.upper_bound <= 1.01 * validation_pdf.lower_bound).all()


@pytest.mark.side_by_side
def test_model_selection_and_certificate_reports(spark, awkward_dir):
    words = load_dense_split(awkward_dir, is_train=True).words
    assert (
        len(collect_validated_rows(classifiers.choose_lasso_model, spark, awkward_dir))
        == len(words) + 1
    )
    steps = collect_validated_rows(classifiers.lasso_certificates, spark, awkward_dir)
    assert [step for step, *_, upper, lower in steps if upper <= 1.01 * lower] == [
        1,
        2,
        3,
        4,
        5,
    ]
    mllib, refined = collect_validated_rows(
        classifiers.svm_certificates, spark, awkward_dir
    )
    assert mllib[2] <= refined[1] <= 1.08 * mllib[2] and refined[1] <= mllib[1] + 1e-6


def compute_svm_objectives(
    rows, words, counts, labels, copies=1
) -> tuple[float, float]:
    """Return the SVM objectives of the (word, weight) rows and of the reference solver.

    Each training example is counted `copies` times.
    """
    design = np.column_stack([counts, np.ones(len(counts))])
    signs = np.where(labels, 1, -1)
    is_penalised = np.arange(len(words) + 1) < len(words)

    def compute_objective(weights):
        hinge_losses = np.maximum(1 - signs * (design @ weights), 0)
        return weights[:-1] @ weights[:-1] / 2 + copies * hinge_losses.sum()

    ref_weights = run_accelerated_proximal_gradient(
        design,
        lambda margins: -copies
        * signs
        * np.clip((1 - signs * margins) / 0.05 + 0.5, 0, 1),
        copies / 0.05,
        lambda weights, step_size: weights / (1 + step_size * is_penalised),
    )
    return compute_objective(to_weight_vector(rows, words)), compute_objective(
        ref_weights
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("archive", ["sample", "awkward"])
def test_svm_objective_is_within_tolerance_of_reference(spark, data_dirs, archive):
    rows = collect_validated_rows(classifiers.svm_fit, spark, data_dirs[archive])
    objective, ref_objective = compute_svm_objectives(
        rows, *load_dense_split(data_dirs[archive], is_train=True)[1:]
    )
    assert objective <= 1.08 * ref_objective


def make_word_features(spark, labels, texts) -> WordFeatures:
    table = pa.table({"id": range(len(texts)), "label": labels, "text": texts})
    documents_df = spark.createDataFrame(table).selectExpr("*", "true AS is_train")
    return WordFeatures(
        documents_df, "id", TextPreprocessor.tweet_words(), shared_only=False
    )


def make_noisy_dataset(spark, copies: int) -> tuple[WordFeatures, tuple]:
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(12)]
    counts = rng.poisson(0.7, (80, len(words))) + np.eye(len(words), dtype=int)[0]
    labels = counts @ rng.normal(size=len(words)) + rng.normal(size=80) > 0
    texts = [" ".join(np.repeat(words, row)) for row in counts]
    return make_word_features(spark, np.tile(labels, copies), texts * copies), (
        words,
        counts,
        labels,
    )


@pytest.mark.side_by_side
def test_svm_is_within_tolerance_with_duplicate_texts(spark):
    features, dataset = make_noisy_dataset(spark, copies=200)
    objective, ref_objective = compute_svm_objectives(
        collect_sorted_rows(svm.fit_svm(features).coefficients()), *dataset, 200
    )
    assert objective <= 1.08 * ref_objective


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_iterations", [1, 100], ids=["poor", "good"])
def test_certify_svm_reports_objective_and_bounds_for_mllib_model(spark, n_iterations):
    features, dataset = make_noisy_dataset(spark, copies=2)
    model = svm.fit_mllib_svm(features, max_iterations=n_iterations)
    expected_objective, ref_objective = compute_svm_objectives(
        collect_sorted_rows(model.coefficients()), *dataset, 2
    )
    objective, lower_bound, upper_bound = svm.certify_svm(
        features, model, tolerance=0.05
    )
    assert objective == pytest.approx(expected_objective)
    assert (
        lower_bound <= min(ref_objective, expected_objective)
        and upper_bound <= 1.05 * lower_bound
    )
    assert (objective <= 1.1 * lower_bound) == (n_iterations == 100)


@pytest.mark.side_by_side
def test_iteration_limit_raises_convergence_error(sample_features):
    with pytest.raises(passes.ConvergenceError, match="minimum may be as low as"):
        svm.fit_svm(sample_features, max_passes=3)
    with pytest.raises(passes.ConvergenceError, match="3 iterations were too few"):
        fit_lasso_path(sample_features, only=[4], max_iterations=3)


def test_training_vectors_span_multiple_partitions(sample_features):
    partition_ids_df = sample_features.training_vectors.selectExpr(
        "spark_partition_id()"
    ).distinct()
    assert partition_ids_df.count() >= 4


def test_held_out_auc_and_accuracy(results, sample_dir):
    test = load_dense_split(sample_dir, is_train=False)
    lasso = results[classifiers.lasso_predict]
    for predictions, score_col in [
        (lasso[lasso.step == 3], "p_true"),
        (lasso[lasso.step == 4], "p_true"),
        (results[classifiers.boosted_trees_predict], "p_true"),
        (results[classifiers.svm_predict], "margin"),
    ]:
        predictions = predictions.sort_values("tweet_id")
        assert predictions.tweet_id.tolist() == test.ids
        assert (predictions.actual_label == test.labels).all()
        assert by_hand.compute_roc_auc(predictions[score_col], test.labels) > 0.8
        assert (
            predictions.predict_label == test.labels
        ).mean() > 1 - test.labels.mean()


def test_comparison_report_matches_model_predictions(results, sample_dir):
    lasso = results[classifiers.lasso_predict]
    predictions = {f"lasso_{step}": lasso[lasso.step == step] for step in range(1, 6)}
    predictions["boosted_trees"] = results[classifiers.boosted_trees_predict]
    predictions["svm"] = results[classifiers.svm_predict]
    report = results[classifiers.compare_classifiers].set_index("model")
    expected = {
        name: (pdf.predict_label == pdf.actual_label).sum()
        for name, pdf in predictions.items()
    }
    assert report.n_correct.to_dict() == expected
    train = load_dense_split(sample_dir, is_train=True)
    assert set(zip(report.n_train, report.n_features)) == {train.counts.shape}


def test_training_error_decreases_with_more_trees(results):
    errors = (
        results[classifiers.boosted_error_by_tree_count]
        .set_index("n_trees")
        .sort_index()
    )
    predictions = results[classifiers.boosted_trees_predict]
    assert errors.index.tolist() == list(range(1, 51))
    assert errors.train_error[50] < errors.train_error[1]
    is_misclassified = predictions.predict_label != predictions.actual_label
    assert errors.test_error[50] == pytest.approx(is_misclassified.mean())


def test_all_models_score_every_new_text(results, sample_dir):
    scores = results[classifiers.score_new_texts_all_models].set_index("text_id")
    expected = {
        row[0]: row[3] for row in run_sql(bayes_sql.NEW_TEXT_SCORES, sample_dir)[1]
    }
    assert scores.p_bayes.to_dict() == pytest.approx(expected)
    assert scores.notna().all(axis=None)
    is_positive = scores[["p_bayes", "p_lasso", "p_boosted", "svm_margin"]] > [
        0.5,
        0.5,
        0.5,
        0,
    ]
    assert (is_positive.sum(axis=1) == scores.votes).all()
    assert (
        scores[is_positive.p_bayes].mean() > scores[~is_positive.p_bayes].mean()
    ).all()


def compute_expected_leaves(tree, dataset: DenseSplit, term_ids) -> np.ndarray:
    col_by_term_id = {
        term_id: dataset.words.index(term) for term, term_id in term_ids.items()
    }
    leaves = np.zeros(len(dataset.ids), int)
    for new_leaf, (leaf, encoded_split) in enumerate(tree.splits, start=1):
        term_id, min_count = divmod(encoded_split, COUNT_RANGE)
        leaves[
            (leaves == leaf) & (dataset.counts[:, col_by_term_id[term_id]] >= min_count)
        ] = new_leaf
    return leaves


def test_every_tree_takes_an_exact_newton_step(
    spark, sample_dir, sample_features, sample_models
):
    model = sample_models["boosted_trees"]
    train = load_dense_split(sample_dir, is_train=True)
    margins = np.full(len(train.ids), model.intercept)
    for tree in model.trees:
        depths = [0]
        for leaf, _ in tree.splits:
            depths[leaf] += 1
            depths.append(depths[leaf])
        assert 1 <= max(depths) <= 7
        leaves = compute_expected_leaves(tree, train, model.term_ids)
        p = by_hand.logistic(margins)
        newton_step = np.bincount(leaves, train.labels - p) / (
            np.bincount(leaves, p * (1 - p)) + 1
        )
        assert tree.values == pytest.approx(0.1 * newton_step, abs=1e-6)
        margins += np.take(tree.values, leaves)
    vectors_df = sample_features.training_vectors
    texts_df = (
        inputs.tweets(spark, sample_dir)
        .join(vectors_df, "tweet_id")
        .select("tweet_id", "text")
    )
    actual = collect_sorted_rows(model.margins(texts_df))
    assert actual == collect_sorted_rows(
        model.predict_vectors(vectors_df), "tweet_id", "margin"
    )
    assert [margin for _, margin in actual] == pytest.approx(margins)


def test_first_split_maximises_gain_over_all_words(sample_dir, sample_models):
    model = sample_models["boosted_trees"]
    train = load_dense_split(sample_dir, is_train=True)
    prior = train.labels.mean()
    has_word = train.counts >= 1
    gradients = (prior - train.labels) @ has_word
    hessians = prior * (1 - prior) * has_word.sum(0)
    sibling_hessians = prior * (1 - prior) * len(train.ids) - hessians
    best_word = train.words[
        np.argmax(gradients**2 * (1 / (hessians + 1) + 1 / (sibling_hessians + 1)))
    ]
    assert tuple(model.trees[0].splits[0]) == (
        0,
        model.term_ids[best_word] * COUNT_RANGE + 1,
    )


def test_node_table_reproduces_model_predictions(results, sample_dir):
    train, test = (load_dense_split(sample_dir, is_train) for is_train in (True, False))
    nodes_pdf = results[classifiers.boosted_trees_fit]
    nodes = {(row.tree, row.node): row for row in nodes_pdf.itertuples()}
    counts = np.vstack([train.counts, test.counts])
    n_train = len(train.ids)
    margins = np.full(len(counts), nodes[1, 1].base_margin)
    stack = [(tree_id, 1, np.ones(len(counts), bool)) for tree_id in range(1, 51)]
    while stack:
        tree_id, node_id, in_node = stack.pop()
        node = nodes.pop((tree_id, node_id))
        labels = train.labels[in_node[:n_train]]
        assert (node.n_tweets, node.n_true, node_id < 256) == (
            len(labels),
            labels.sum(),
            True,
        )
        if np.isnan(node.leaf_value):
            above_threshold = counts[:, train.words.index(node.word)] > node.threshold
            stack += [
                (tree_id, 2 * node_id + branch, in_node & (above_threshold == branch))
                for branch in (0, 1)
            ]
        else:
            margins[in_node] += node.leaf_value
    assert not nodes
    predictions = results[classifiers.boosted_trees_predict].sort_values("tweet_id")
    assert predictions.p_true.tolist() == pytest.approx(
        by_hand.logistic(margins[n_train:])
    )


@pytest.mark.side_by_side
def test_every_split_maximises_gain_given_previous_trees(spark):
    features, (words, counts, labels) = make_noisy_dataset(spark, copies=3)
    settings = BoostingSettings(n_trees=4, max_depth=3, learning_rate=1)
    model = fit_boosted_trees(features, settings)
    col_by_term_id = {
        term_id: words.index(term) for term, term_id in model.term_ids.items()
    }
    candidate_masks = np.hstack(
        [counts >= min_count for min_count in range(1, counts.max() + 1)]
    )
    margins = np.full(len(labels), model.intercept)
    for tree in model.trees:
        p = by_hand.logistic(margins)
        leaves = np.zeros(len(labels), int)
        for new_leaf, (leaf, encoded_split) in enumerate(tree.splits, start=1):
            term_id, min_count = divmod(encoded_split, COUNT_RANGE)
            split_masks = np.column_stack(
                [counts[:, col_by_term_id[term_id]] >= min_count, candidate_masks]
            )
            grad_hess = 3 * np.array([p - labels, p * (1 - p)]) * (leaves == leaf)
            child_sums = np.array([grad_hess @ split_masks, grad_hess @ ~split_masks])
            split_scores = (child_sums[:, 0] ** 2 / (child_sums[:, 1] + 1)).sum(axis=0)
            assert split_scores[0] == pytest.approx(
                split_scores[child_sums[:, 1].min(axis=0) >= 1].max()
            )
            leaves[(leaves == leaf) & split_masks[:, 0]] = new_leaf
        margins += np.take(tree.values, leaves)


@pytest.mark.side_by_side
def test_trees_split_on_rare_words_in_large_dataset(spark):
    labels = np.arange(200_000) % 10 == 0
    texts = [
        f"all rare{i // 500}" if label else "all" for i, label in enumerate(labels)
    ]
    settings = BoostingSettings(n_trees=2, max_depth=3)
    model = fit_boosted_trees(make_word_features(spark, labels, texts), settings)
    assert [len(tree.splits) for tree in model.trees] == [3, 3]
    assert all(word.startswith("rare") for word in model.term_ids)


@pytest.fixture
def before_each_pass(monkeypatch):
    """Return a function that registers a callback to run before each boosting pass.

    The callback receives the trees not yet included in the stored margins.
    """

    def register_callback(callback):
        original_rank_splits = IndexedRows.rank_splits

        def spy_rank_splits(rows, recent_trees, *args):
            callback(recent_trees)
            return original_rank_splits(rows, recent_trees, *args)

        monkeypatch.setattr(IndexedRows, "rank_splits", spy_rank_splits)

    return register_callback


def test_speculative_splits_halve_passes_without_changing_trees(
    sample_features, sample_models, before_each_pass
):
    settings = BoostingSettings(n_trees=12)
    recorded_passes = []
    before_each_pass(recorded_passes.append)
    speculative_trees = fit_boosted_trees(sample_features, settings).trees
    assert len(recorded_passes) <= 12 * 7 // 2
    recorded_passes.clear()
    levelwise_trees = fit_boosted_trees(
        sample_features, replace(settings, guessed_nodes=0)
    ).trees
    assert len(recorded_passes) == 12 * 7 and speculative_trees == levelwise_trees
    saved_trees = sample_models["boosted_trees"].trees
    assert [
        (list(map(tuple, splits)), values) for splits, values in saved_trees[:12]
    ] == levelwise_trees


def test_shuffled_passes_and_stored_margins_give_the_same_trees(
    sample_features, monkeypatch, configure, before_each_pass
):
    settings = BoostingSettings(n_trees=4, max_depth=3)
    recent_tree_counts = set()
    expected = fit_boosted_trees(sample_features, settings).trees
    before_each_pass(lambda recent_trees: recent_tree_counts.add(len(recent_trees)))
    monkeypatch.setattr(passes, "UNSHUFFLED_ROWS", 0)
    monkeypatch.setattr(passes, "CELLS_PER_BLOCK", 4_000)
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    assert fit_boosted_trees(sample_features, settings).trees == expected
    assert recent_tree_counts == {0, 1}


def test_boosting_recovers_from_cache_eviction(
    spark, sample_features, before_each_pass
):
    settings = BoostingSettings(n_trees=2, max_depth=2)
    evicted_rdds = []
    expected = fit_boosted_trees(sample_features, settings).trees
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    before_each_pass(
        lambda _: evicted_rdds.extend(
            rdd.unpersist(True) for rdd in get_cached_rdds().values()
        )
    )
    assert fit_boosted_trees(sample_features, settings).trees == expected
    assert evicted_rdds


def test_svm_pass_runs_at_most_five_jobs_without_shuffling_training_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "CELLS_PER_BLOCK", 5_000)
    features, _ = make_noisy_dataset(spark, copies=100)
    initial_weights_df = spark.createDataFrame([], "term_id long, weight double")
    with closing(tighten_bounds(features, initial_weights_df, cost=1.0)) as bounds_iter:
        next(bounds_iter)
        with measuring(spark) as metrics:
            assert len(list(islice(bounds_iter, 3))) == 3
    assert metrics.n_jobs <= 3 * 5
    assert 0 < metrics.shuffled_rows < features.sizes.n_train / 5


def test_svm_fits_rare_words_when_vocabulary_exceeds_mllib_limit(spark, monkeypatch):
    texts = [f"w{i} w{i % 50} w{i % 7}" for i in range(300)]
    features = make_word_features(spark, [i % 3 == 0 for i in range(300)], texts)
    monkeypatch.setattr(svm, "MLLIB_WORDS", 150)
    with pytest.raises(ValueError, match="too many for MLlib"):
        svm.fit_mllib_svm(features)
    weight_by_word = dict(collect_sorted_rows(svm.fit_svm(features).coefficients()))
    assert all((weight_by_word[f"w{i}"] > 0) == (i % 3 == 0) for i in range(50, 300))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "counts", [(1, 2, 3, 4), (1_500, 1_501, 1_502, 1_503)], ids=str
)
def test_trees_split_on_word_count_thresholds(spark, counts):
    rows = [(i, True, i % 4 >= 2, "very " * counts[i % 4]) for i in range(200)]
    documents_df = spark.createDataFrame(
        rows, "id long, is_train boolean, label boolean, text string"
    )
    features = WordFeatures(
        documents_df, "id", TextPreprocessor.tweet_words(), shared_only=False
    )
    model = fit_boosted_trees(features, BoostingSettings(n_trees=2, max_depth=1))
    assert all(
        row.label == row.predict_label for row in model.predict(documents_df).collect()
    )


def write_small_archive(output_dir, handles):
    tweets = [
        {"tweet_id": i, "handle": h, "text": "same words"}
        for i, h in enumerate(handles, 1)
    ]
    requests = [{"request_id": 1, "tweet_id": 1}]
    texts = [{"text_id": 1, "text": None}]
    return archives.write_archive(
        output_dir, tweets=tweets, explain_requests=requests, new_texts=texts
    )


def test_models_predict_class_prior_for_uninformative_features(spark, tmp_path):
    data_dir = write_small_archive(tmp_path, [inputs.TARGET_AUTHOR, "ann"] * 2)
    scores = classifiers.score_new_texts_all_models(spark, data_dir).first()
    prior = load_dense_split(data_dir, is_train=True).labels.mean()
    assert (scores.p_lasso, scores.p_boosted) == pytest.approx((prior, prior))


@pytest.mark.parametrize("handles", [[], ["ann"] * 10], ids=["no tweets", "one class"])
def test_results_are_empty_without_both_classes(spark, tmp_path, results, handles):
    data_dir = write_small_archive(tmp_path, handles)
    analyses = [*results, classifiers.lasso_path, classifiers.svm_fit]
    analyses += [classifiers.choose_lasso_model]
    analyses += [classifiers.lasso_certificates, classifiers.svm_certificates]
    analyses += [
        explanations.explain_correct_boosted,
        explanations.explain_across_models,
    ]
    dfs = run_concurrently(
        spark, *[partial(analysis, spark, data_dir) for analysis in analyses]
    )
    assert all(df.isEmpty() for df in dfs)
    for analysis, df in zip(analyses, dfs):
        assert_schema_and_unique_keys(analysis, df, [])
