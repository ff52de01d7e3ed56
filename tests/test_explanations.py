"""Test explanations against reference implementations that build and score each text variant."""

from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.ml import Pipeline, classification
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.sql.functions import col

from penprint.explain import explainer, reports
from penprint.explain.sampling import Sampling, Variants
from penprint.explain.surrogate import fit_surrogate
from penprint.functions.preparation import TextPreprocessor
from penprint.models.bayes import NaiveBayes
from penprint.plans import bayes_sql, explanations, inputs
from penprint.session import run_concurrently
from tests import by_hand
from tests.archives import EDGE_CASE_TEXTS
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.shapes import assert_schema_and_unique_keys

REQUESTED_TEXTS_SQL = (
    "SELECT tweet_id, text FROM tweets SEMI JOIN explain_requests USING (tweet_id)"
)


class ExplainedArchive:
    """An archive's explanation results and a plain Python reference for its Naive Bayes model."""

    def __init__(self, spark, data_dir):
        self.data_dir = data_dir
        self.stop_words = inputs.stop_words(spark, data_dir)
        self.weights = {
            row[0]: np.log(row[3] / row[4]) for row in self.sql(bayes_sql.MODEL)
        }
        self.texts = dict(self.sql("SELECT tweet_id, text FROM tweets"))
        self.requested = {
            i: text
            for i, text in self.sql(REQUESTED_TEXTS_SQL)
            if by_hand.features(text)
        }
        analyses = [
            explanations.explain_requested_tweets,
            explanations.explain_correct_bayes,
            explanations.explain_worst_errors,
            explanations.explain_short_texts,
            explanations.explanation_variants,
            explanations.explanation_spans,
            explanations.explanation_word_summary,
            explanations.explain_leading_authors,
            explanations.explain_any_scorer,
        ]
        result_dfs = run_concurrently(
            spark, *[partial(analysis, spark, data_dir) for analysis in analyses]
        )
        self.results = dict(zip(analyses, result_dfs))

    def sql(self, query):
        return run_sql(query, self.data_dir)[1]

    def margin(self, text):
        return sum(
            self.weights.get(term, 0)
            for term in by_hand.extract_clean_terms(text, self.stop_words)
        )

    def cases(self, analysis):
        rows_by_case = defaultdict(list)
        rows = self.results[analysis].collect()
        assert_schema_and_unique_keys(analysis, self.results[analysis], rows)
        for row in sorted(rows):
            rows_by_case[row[0]].append(row)
        return rows_by_case


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def archive(spark, data_dirs, request):
    return ExplainedArchive(spark, data_dirs[request.param])


def mask_text(text, kept_features):
    masked_features = set(by_hand.features(text)) - set(kept_features)
    return "".join(
        " " if piece in masked_features else piece for piece in by_hand.pieces(text)
    )


def assert_near_reference_loss(archive, text, rows):
    features = by_hand.features(text)
    tokens = by_hand.full_tokens(text)
    contributions = np.array(
        [tokens.count(feature) * archive.margin(feature) for feature in features]
    )
    rng = np.random.default_rng(0)
    permutations = rng.random((100_000, len(features))).argsort(axis=1)
    masks = permutations < rng.integers(1, len(features) + 1, (len(permutations), 1))
    sign = 1 if contributions.sum() > 1e-9 else -1
    fit = by_hand.make_ridge_fitter(
        masks, by_hand.logistic(sign * (masks @ contributions))
    )
    coefficients, intercept, loss = fit([features.index(row.feature) for row in rows])

    weights = [row.feature_weight for row in rows]
    assert [row.rank for row in rows] == list(range(1, min(6, len(features)) + 1))
    assert rows == sorted(rows, key=lambda row: (-abs(row.feature_weight), row.feature))
    assert [row.supports for row in rows] == [weight > 0 for weight in weights]
    assert rows[0].label == (sign > 0)
    assert rows[0].label_prob == pytest.approx(
        by_hand.logistic(sign * contributions.sum())
    )
    assert rows[0].model_prediction == pytest.approx(
        rows[0].model_intercept + sum(weights)
    )
    assert weights == pytest.approx(coefficients, abs=0.04)
    assert rows[0].model_intercept == pytest.approx(intercept, abs=0.04)
    assert loss <= fit(by_hand.forward_select(fit, len(features), 6))[2] + 0.003


def assert_explains(archive, analysis, tweet_ids):
    cases = archive.cases(analysis)
    assert cases.keys() == {i for i in tweet_ids if by_hand.features(archive.texts[i])}
    for tweet_id, rows in cases.items():
        assert_near_reference_loss(archive, archive.texts[tweet_id], rows)


def test_explains_requested_tweets(archive):
    assert_explains(archive, explanations.explain_requested_tweets, archive.requested)


def test_explains_first_correct_predictions(archive):
    id_rows = archive.sql(f"""
        SELECT tweet_id FROM {bayes_sql.SCORED_TEST_TWEETS}
        WHERE label = predict_label ORDER BY tweet_id LIMIT 6""")
    assert_explains(
        archive, explanations.explain_correct_bayes, [i for (i,) in id_rows]
    )


def test_explains_worst_errors(archive):
    id_rows = archive.sql(f"""
        SELECT tweet_id FROM {bayes_sql.SCORED_TEST_TWEETS} WHERE label <> predict_label
        QUALIFY row_number() OVER (
            PARTITION BY label ORDER BY round(abs(margin), 6) DESC, tweet_id) <= 6""")
    assert_explains(archive, explanations.explain_worst_errors, [i for (i,) in id_rows])


def assert_surrogate_fits_reference_scores(text, rows, predict_proba):
    """Assert that `rows` are the surrogate for the predicted class of `text`; return the class index."""
    features = by_hand.features(text)
    pieces = by_hand.pieces(text)
    masks = Sampling().masks(rows[0][0], len(features))
    unique_masks, inverse_indices = np.unique(masks, axis=0, return_inverse=True)
    feature_masks = [dict(zip(features, mask.tolist())) for mask in unique_masks]
    scores = [
        predict_proba([p if mask.get(p, True) else " " for p in pieces])
        for mask in feature_masks
    ]
    scores = np.array(scores)[inverse_indices]
    predicted_class = np.argmax(scores[0] >= scores[0].max() - 1e-10)
    fit = by_hand.make_ridge_fitter(masks, scores[:, predicted_class])
    coefficients, intercept, loss = fit([features.index(row.feature) for row in rows])
    assert [row.rank for row in rows] == list(range(1, min(6, len(features)) + 1))
    assert [row.feature_weight for row in rows] == pytest.approx(coefficients, abs=1e-8)
    assert rows[0].label_prob == pytest.approx(scores[0, predicted_class])
    assert rows[0].model_intercept == pytest.approx(intercept)
    assert loss <= fit(by_hand.forward_select(fit, len(features), 6))[2] + 1e-9
    return predicted_class


def check_and_sample_cases(archive, analysis):
    """Assert that every requested text is explained, and return a sample for full variant scoring."""
    cases = archive.cases(analysis)
    assert cases.keys() == archive.requested.keys()
    ids_by_length = sorted(cases, key=lambda tweet_id: len(archive.requested[tweet_id]))
    return [
        (archive.requested[tweet_id], cases[tweet_id])
        for tweet_id in ids_by_length[:12:3]
    ]


def test_explains_saved_multiclass_author_model(spark, archive):
    train_rows = (
        inputs.load_train_test_tweets(spark, archive.data_dir)
        .where("is_train")
        .collect()
    )
    tweet_counts = Counter(row.handle for row in train_rows)
    authors = [
        None,
        *sorted(tweet_counts, key=lambda handle: (-tweet_counts[handle], handle))[:10],
    ]
    term_counts = defaultdict(lambda: np.ones(len(authors)))
    for row in train_rows:
        for term in by_hand.extract_clean_terms(row.text, archive.stop_words):
            term_counts[term][
                authors.index(row.handle) if row.handle in authors else 0
            ] += 1
    class_totals = sum(term_counts.values())
    log_likelihoods = {
        term: np.log(counts / class_totals) for term, counts in term_counts.items()
    }

    def predict_proba(pieces):
        terms = by_hand.extract_clean_terms("".join(pieces), archive.stop_words)
        class_scores = sum(
            (log_likelihoods.get(term, 0) for term in terms), np.zeros(len(authors))
        )
        return np.exp(class_scores - np.logaddexp.reduce(class_scores))

    for text, rows in check_and_sample_cases(
        archive, explanations.explain_leading_authors
    ):
        predicted_class = assert_surrogate_fits_reference_scores(
            text, rows, predict_proba
        )
        assert (rows[0].predict_class, rows[0].predict_author) == (
            predicted_class,
            authors[predicted_class],
        )


def test_explains_averaging_ensemble(spark, archive):
    def extract_terms(text):
        return by_hand.extract_clean_terms(text, archive.stop_words)

    def extract_bigrams(text):
        return [
            "_".join(pair)
            for pair in pairwise(t.lower() for t in by_hand.full_tokens(text))
        ]

    train_rows = (
        inputs.load_train_test_tweets(spark, archive.data_dir)
        .where("is_train")
        .collect()
    )
    models = {
        tokenize: by_hand.compute_bayes_weights(
            (tokenize(row.text), row.label) for row in train_rows
        )
        for tokenize in (extract_terms, extract_bigrams)
    }

    def predict_proba(pieces):
        margins = [
            sum(w.get(t, 0) for t in tokenize("".join(pieces)))
            for tokenize, w in models.items()
        ]
        p_true = by_hand.logistic(margins).mean()
        return 1 - p_true, p_true

    for text, rows in check_and_sample_cases(archive, explanations.explain_any_scorer):
        assert rows[0].label == assert_surrogate_fits_reference_scores(
            text, rows, predict_proba
        )


def test_short_text_explanations_match_exhaustive_fit(archive):
    texts = dict(archive.sql("SELECT DISTINCT text_id, text FROM new_texts"))
    cases = archive.cases(explanations.explain_short_texts)
    assert cases.keys() == {
        i for i, text in texts.items() if 1 <= len(by_hand.features(text)) <= 6
    }
    for text_id, rows in cases.items():
        features = np.array([row.feature for row in rows], dtype=object)
        masks = np.array(list(product([True, False], repeat=len(features)))[:-1])
        margins = np.array(
            [archive.margin(mask_text(texts[text_id], features[m])) for m in masks]
        )
        response = by_hand.logistic(margins if rows[0].label else -margins)
        coefficients, intercept, _ = by_hand.fit_ridge(masks, response)
        assert sorted(features) == sorted(by_hand.features(texts[text_id]))
        assert [row.feature_weight for row in rows] == pytest.approx(
            coefficients, abs=2e-9
        )
        assert rows[0].model_intercept == pytest.approx(intercept, abs=1e-8)
        assert (rows[0].model_r2 is None) == (np.ptp(response) <= 1e-9)


def test_variants_match_reference(archive):
    variants = archive.results[explanations.explanation_variants].toPandas()
    assert set(variants.tweet_id) == archive.requested.keys()
    for tweet_id, rows in variants.sort_values("variant").groupby("tweet_id"):
        text = archive.requested[tweet_id]
        n_features = len(by_hand.features(text))
        assert rows.variant.tolist() == list(range(5_000))
        assert rows.variant_text.iloc[0] == text
        assert rows.n_kept.mean() == pytest.approx(
            (n_features + 1) / 2, abs=0.03 * n_features
        )
        for row in rows[::250].itertuples():
            kept_features = by_hand.features(row.variant_text)
            assert (row.n_features, row.n_kept) == (n_features, len(kept_features))
            assert row.variant_text == mask_text(text, kept_features)
            assert row.weight == pytest.approx((len(kept_features) / n_features) ** 0.5)
            assert row.p_true == pytest.approx(
                by_hand.logistic(archive.margin(row.variant_text))
            )


def get_selected_feature_weights(archive):
    rows = archive.results[explanations.explain_requested_tweets].collect()
    return {(row.tweet_id, row.feature): row.feature_weight for row in rows}


def test_spans_match_reference(archive):
    weights = get_selected_feature_weights(archive)
    expected = []
    for tweet_id, text in archive.requested.items():
        end = 0
        for pos, token in enumerate(by_hand.full_tokens(text), start=1):
            start = text.index(token, end)
            weight = weights.get((tweet_id, token))
            supports = None if weight is None else weight > 0
            end = start + len(token)
            expected.append(
                (tweet_id, pos, token, start + 1, len(token), weight, supports)
            )
    assert_same_rows(
        collect_sorted_rows(archive.results[explanations.explanation_spans]), expected
    )


def test_word_summary_matches_reference(archive):
    weights = get_selected_feature_weights(archive)
    grouped_weights = defaultdict(list)
    for tweet_id, text in archive.requested.items():
        label = bool(archive.margin(text) > 1e-9)
        for feature in by_hand.features(text):
            grouped_weights[label, feature].append(weights.get((tweet_id, feature)))
    expected = []
    for key, group in grouped_weights.items():
        selected = [weight for weight in group if weight is not None]
        mean = sum(selected) / len(selected) if selected else None
        expected.append(
            (
                *key,
                len(group),
                len(selected),
                sum(weight > 0 for weight in selected),
                mean,
            )
        )
    assert_same_rows(
        collect_sorted_rows(archive.results[explanations.explanation_word_summary]),
        expected,
    )


def assert_variant_scores_match_text_scores(spark, model, texts):
    cases_df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    variants_df = explainer.score_variants(
        model, cases_df, "id", Sampling(n_variants=60)
    )
    variant_texts_df = variants_df.selectExpr(
        "id", "variant", "p_true AS p", "variant_text AS text"
    )
    variant_scores, text_scores = zip(
        *collect_sorted_rows(model.predict(variant_texts_df), "p", "p_true")
    )
    assert len(set(text_scores)) > 5
    assert variant_scores == pytest.approx(text_scores, rel=1e-9)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["bayes", "lasso", "boosted_trees", "svm"])
def test_fragment_scoring_matches_full_text_scoring(
    spark, sample_dir, sample_models, name
):
    words = list(sample_models["boosted_trees"].term_ids)[:30]
    joined_texts = [
        "/".join(words),
        ",".join(words[:4]) + " (" + "—".join(words[:3]) + ")",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *joined_texts,
        *[text for _, text in run_sql(REQUESTED_TEXTS_SQL, sample_dir)[1]],
    ]
    assert_variant_scores_match_text_scores(spark, sample_models[name], texts)


def assert_optimal_surrogates(model, texts_df, actual):
    """Assert that `actual` holds the optimal surrogates for the variants `model` scores for `texts_df`."""
    variants = (
        explainer.score_variants(model, texts_df, "tweet_id")
        .toPandas()
        .sort_values("variant")
    )
    assert set(actual.tweet_id) == set(variants.tweet_id)
    for tweet_id, tweet_variants in variants.groupby("tweet_id"):
        rows, p_true = (
            actual[actual.tweet_id == tweet_id],
            tweet_variants.p_true.to_numpy(),
        )
        features = by_hand.features(tweet_variants.variant_text.iloc[0])
        response = p_true if p_true[0] > 0.5 else 1 - p_true
        fit = by_hand.make_ridge_fitter(
            Sampling().masks(tweet_id, len(features)), response
        )
        coefficients, _, loss = fit(
            [features.index(feature) for feature in rows.feature]
        )
        assert rows.label_prob.tolist() == pytest.approx(
            [response[0]] * min(6, len(features))
        )
        assert rows.feature_weight.tolist() == pytest.approx(coefficients, abs=1e-8)
        assert loss <= fit(by_hand.forward_select(fit, len(features), 6))[2] + 1e-9


@pytest.mark.side_by_side
def test_word_model_fits_and_explanations_are_deterministic(
    spark, sample_dir, sample_features, sample_models
):
    cross_model_results, boosted_results = run_concurrently(
        spark,
        lambda: explanations.explain_across_models(spark, sample_dir).toPandas(),
        lambda: explanations.explain_correct_boosted(spark, sample_dir).toPandas(),
    )
    texts_df = spark.createDataFrame(
        run_sql(REQUESTED_TEXTS_SQL, sample_dir)[1], "tweet_id long, text string"
    )
    for name in ("lasso", "boosted_trees", "svm"):
        assert_optimal_surrogates(
            sample_models[name],
            texts_df,
            cross_model_results[cross_model_results.model == name],
        )

    model = sample_models["boosted_trees"]
    tweets_df = inputs.load_train_test_tweets(spark, sample_dir)
    test_df = tweets_df.join(sample_features.test_vectors, "tweet_id", "semi")
    correct_ids = [
        i
        for (i,) in collect_sorted_rows(
            model.predict(test_df).where("label = predict_label"), "tweet_id"
        )
    ]
    assert_optimal_surrogates(
        model, test_df.where(test_df.tweet_id.isin(correct_ids[:4])), boosted_results
    )


@pytest.mark.side_by_side
def test_bigram_model_is_explained_from_full_texts(spark, textbook):
    model = NaiveBayes.fit(textbook.training, TextPreprocessor.stemmed([]))
    assert_variant_scores_match_text_scores(
        spark, model, ["Tokyo x Japan y Chinese Macao"]
    )
    with pytest.raises(ValueError, match="single full tokens"):
        reports.compute_ablation_effects(model, textbook.unseen, "id")


@pytest.mark.side_by_side
def test_recovers_known_coefficients_from_long_text_without_spaces(spark):
    def score_linear(df):
        indicators = {
            word: col("text").contains(word).cast("int") for word in ("w7x", "w500x")
        }
        return df.withColumn(
            "p_true", 0.3 + 0.6 * indicators["w7x"] - 0.2 * indicators["w500x"]
        )

    text = ",".join(f"w{i}x" for i in range(1_000))
    texts_df = spark.createDataFrame([(1, text)], "id long, text string")
    first, second = sorted(
        explainer.explain(score_linear, texts_df, "id", n_features=2).collect()
    )
    assert (first.feature, second.feature, first.label) == ("w7x", "w500x", True)
    actual = (
        first.feature_weight,
        second.feature_weight,
        first.model_intercept,
        first.label_prob,
    )
    assert actual == pytest.approx((0.6, -0.2, 0.3, 0.7), abs=0.005)


def test_long_text_fragments_are_emitted_in_bounded_batches():
    words = [f"w{i}" for i in range(2_000)]
    case = {
        "case_id": 1,
        "features": words,
        "stretches": [by_hand.pieces(",".join(words))],
    }
    variants = Variants(case, Sampling())
    batches = [batch for shard in range(2) for batch in variants.fragments(shard, 2)]
    assert sorted(n for batch in batches for n in batch["fragment"]) == list(
        range(5_000)
    )
    assert max(sum(map(len, batch["text"])) for batch in batches) < 8 << 20


@pytest.mark.side_by_side
def test_explains_mllib_pipeline_by_class_index(textbook):
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words"),
        CountVectorizer(inputCol="words", outputCol="features"),
        classification.NaiveBayes(),
    ]
    pipeline = Pipeline(stages=stages).fit(
        textbook.training.selectExpr("text", "int(label) label")
    )
    rows = explainer.explain(pipeline.transform, textbook.unseen, "id").collect()
    assert (rows[0].label, rows[0].label_prob) == (1, pytest.approx(0.597131, abs=1e-6))
    assert [row.feature for row in rows if row.supports] == ["Chinese"]
    with pytest.raises(ValueError, match="p_true or probability"):
        explainer.explain(lambda df: df, textbook.unseen, "id")


@pytest.mark.side_by_side
def test_explains_textbook_example(textbook):
    model = NaiveBayes.fit(textbook.training, TextPreprocessor.raw())
    exhaustive_sampling = Sampling(exhaustive=True)
    rows = explainer.explain(
        model, textbook.unseen, "id", sampling=exhaustive_sampling
    ).collect()
    expected = {"Chinese": -0.402367, "Tokyo": 0.211853, "Japan": 0.211853}
    assert {row.feature: row.feature_weight for row in rows} == pytest.approx(
        expected, abs=1e-6
    )
    assert (rows[0].label, rows[0].label_prob) == (
        False,
        pytest.approx(0.574350, abs=1e-6),
    )
    assert rows[0][-3:] == pytest.approx((0.518061, 0.539400, 0.988456), abs=1e-6)


@pytest.mark.side_by_side
def test_explanation_is_independent_of_other_texts(spark, sample_dir, sample_models):
    texts_df = spark.createDataFrame(
        run_sql(REQUESTED_TEXTS_SQL, sample_dir)[1], "id long, text string"
    )
    postfiltered_df = explainer.explain(sample_models["svm"], texts_df, "id").where(
        "id % 2 = 0"
    )
    prefiltered_df = explainer.explain(
        sample_models["svm"], texts_df.where("id % 2 = 0").repartition(3), "id"
    )
    assert (
        collect_sorted_rows(postfiltered_df)
        == collect_sorted_rows(prefiltered_df)
        != []
    )


def test_forward_selection_matches_refitting_each_candidate():
    masks = Sampling().masks(1, 25)
    response = by_hand.logistic(masks @ np.random.default_rng(1).normal(size=25))
    fit = by_hand.make_ridge_fitter(masks, response)
    surrogate = fit_surrogate(masks, response, np.sqrt(masks.mean(axis=1)), 6)
    assert surrogate.chosen == by_hand.forward_select(fit, 25, 6)
    assert surrogate.coefficients == pytest.approx(fit(surrogate.chosen)[0])


def test_negligible_weights_are_reported_as_zero_without_affecting_r2():
    masks = Sampling(exhaustive=True).masks(1, 4)
    surrogate = fit_surrogate(
        masks, masks.sum(axis=1) * 6e-10, np.sqrt(masks.mean(axis=1)), 6
    )
    assert not surrogate.coefficients.any()
    assert surrogate.r2 == pytest.approx(1, abs=1e-3)


def test_sampling_is_uniform_across_and_within_subset_sizes():
    bitmasks = Sampling(n_variants=90_000).masks(-7, 3) @ [1, 2, 4]
    frequencies = np.bincount(bitmasks) / len(bitmasks)
    assert frequencies == pytest.approx([0, *[1 / 9] * 6, 1 / 3], abs=0.005)
