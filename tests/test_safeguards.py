"""Tests that the validation checks inside each job detect injected faults."""

import pytest
from pyspark.sql.functions import col

from penprint.jobs import training
from penprint.models import evaluation
from penprint.models.bayes import NaiveBayes
from penprint.operators import matrix
from penprint.plans import bayes, classifiers, explanations, matrices
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "damage",
    [
        lambda model: NaiveBayes(
            model.preparation, model.contents()[0].filter("term != 'wall'")
        ),
        lambda model: NaiveBayes(model.preparation.with_ngrams(2), model.contents()[0]),
    ],
    ids=["a lost column", "another preparation"],
)
def test_train_test_feature_mismatch_raises(spark, awkward_dir, monkeypatch, damage):
    original_load_model = training.load_model
    monkeypatch.setattr(
        training, "load_model", lambda *args: damage(original_load_model(*args))
    )
    with pytest.raises(RuntimeError, match="training and test features differ"):
        bayes.classify_authors_from_csv(spark, awkward_dir)


def test_mislabeled_matrix_rows_raise(spark, awkward_dir, monkeypatch):
    original_label_and_split = training.label_and_split

    def mislabel(*args):
        return original_label_and_split(*args).withColumn(
            "label", col("tweet_id") % 2 == 0
        )

    monkeypatch.setattr(training, "label_and_split", mislabel)
    with pytest.raises(RuntimeError, match="their own tweet's label"):
        classifiers.compare_classifiers(spark, awkward_dir)


def test_mismatch_between_correct_predictions_and_accuracy_raises(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        evaluation, "correct_predictions", lambda df: df.filter("label")
    )
    with pytest.raises(RuntimeError, match="do not agree"):
        explanations.explain_correct_bayes(spark, awkward_dir)


@pytest.mark.parametrize(
    "attach_ids",
    [
        lambda cells_df, term_ids_df: cells_df.join(term_ids_df, "term", "left").fillna(
            0, "term_id"
        ),
        lambda cells_df, term_ids_df: cells_df.join(
            term_ids_df.withColumn("term_id", col("term_id") + 1), "term"
        ),
    ],
    ids=["unknown terms stay", "columns are shifted"],
)
def test_incorrect_alignment_is_reported_as_feature_mismatch(
    spark, sample_dir, monkeypatch, attach_ids
):
    def misalign(cells_df, vocabulary_df):
        return matrix.AlignedMatrix(
            attach_ids(cells_df, vocabulary_df.drop("n")), vocabulary_df
        )

    monkeypatch.setattr(matrix, "align", misalign)
    stage_results = collect_sorted_rows(
        matrices.features_match(spark, sample_dir), "stage", "is_match"
    )
    assert stage_results == [("after", False), ("before", False)]
