"""Tests for scoring user-supplied tables and for models saved with a custom tokenizer."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, split

import penprint
from penprint.explain.explainer import explain
from penprint.functions.preparation import TextPreprocessor, SqlTokenizer
from penprint.jobs.attribution import explain_texts, score_texts
from penprint.models.bayes import NaiveBayes
from penprint.models.multiclass import MulticlassBayes
from penprint.plans.bayes import CHARACTER_TRIGRAMS
from penprint.sources.store import Table
from tests.archives import EDGE_CASE_TEXTS
from tests.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

BAYES_MODEL_CLASSES = (NaiveBayes, MulticlassBayes)
CONFLICTING_COLUMN_NAMES = "weight term n pos place size bonus label n_copies _copies _key _column_1 a.b`c".split()
SAVED_MODEL_SCRIPT = """
import sys
from penprint.jobs.attribution import explain_texts, score_texts
from penprint.session import start_session

folder, spark = sys.argv[1], start_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
texts = spark.read.parquet(f"{folder}/texts")
score_texts(f"{folder}/model", texts, f"{folder}/scores")
explain_texts(f"{folder}/model", texts, "id", f"{folder}/explanations")
"""


@pytest.fixture(scope="module")
def models(textbook, sample_models):
    bayes_models = {
        model_class.kind: model_class.fit(textbook.training, TextPreprocessor.raw())
        for model_class in BAYES_MODEL_CLASSES
    }
    return bayes_models | sample_models


@pytest.mark.parametrize(
    "name", ["naive_bayes", "multiclass_bayes", "svm", "boosted_trees"]
)
def test_predict_preserves_arbitrary_columns_and_duplicate_rows(spark, models, name):
    texts = ["Chinese Tokyo thank", "Japan Japan family", "unknown", "", None]
    baseline_df = models[name].predict(
        spark.createDataFrame(list(enumerate(texts)), ["id", "text"])
    )
    result_columns = baseline_df.drop("id").columns
    expected = [row[1:] for row in collect_sorted_rows(baseline_df)]

    extra_columns = {column: lit(column) for column in CONFLICTING_COLUMN_NAMES} | {
        "predict_label": lit("replaced")
    }
    duplicated_df = spark.createDataFrame(
        [(text,) for text in texts * 3], "text string"
    ).coalesce(2)
    scored_df = models[name].predict(
        duplicated_df.withColumns(extra_columns | {"tags": expr("map(1, 2)")})
    )
    assert scored_df.columns == [*CONFLICTING_COLUMN_NAMES, "tags", *result_columns]
    assert sorted(collect_sorted_rows(scored_df.drop("tags"))) == sorted(
        (*CONFLICTING_COLUMN_NAMES, *row) for row in expected * 3
    )
    assert sorted(collect_sorted_rows(models[name].predict(duplicated_df))) == sorted(
        expected * 3
    )


def test_sql_tokenizer_accepts_any_column_and_round_trips_through_json(spark):
    preprocessor = TextPreprocessor(CHARACTER_TRIGRAMS)
    assert (
        TextPreprocessor.from_dict(json.loads(json.dumps(preprocessor.to_dict())))
        == preprocessor
    )
    texts = [*EDGE_CASE_TEXTS, "Go on", "🙂🙂é\n"]
    df = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], ["id", "body", "text"]
    )
    assert collect_sorted_rows(df.select("id", preprocessor.terms("body"))) == [
        (i, [text[k : k + 3] for k in range(len(text or "") - 2)])
        for i, text in enumerate(texts)
    ]
    preprocessor_with_comment = TextPreprocessor(
        SqlTokenizer("split(text, ';') -- by semicolons"), stop_words=("b",)
    )
    assert spark.range(1).select(preprocessor_with_comment.terms(lit("a;b;c"))).first()[
        0
    ] == ["a", "c"]


def test_saved_model_scores_and_explains_in_new_process(
    spark, textbook, tmp_path_factory
):
    base_dir = str(tmp_path_factory.mktemp("saved"))
    model = NaiveBayes.fit(textbook.training, TextPreprocessor(CHARACTER_TRIGRAMS))
    model.save(f"{base_dir}/model")
    textbook.unseen.write.parquet(f"{base_dir}/texts")
    command = [sys.executable, "-c", SAVED_MODEL_SCRIPT, base_dir]
    subprocess.run(
        command, check=True, cwd=Path(penprint.__file__).parents[1], timeout=600
    )

    scores_df = Table(spark, f"{base_dir}/scores").read()
    explanations_df = Table(spark, f"{base_dir}/explanations").read()
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        model.predict(textbook.unseen)
    )
    assert scores_df.first().n_known > 20 and explanations_df.count() == 3
    assert_same_rows(
        collect_sorted_rows(explanations_df),
        collect_sorted_rows(explain(model, textbook.unseen, "id")),
    )


def test_jobs_accept_python_tokenizer_for_saved_model(textbook, tmp_path_factory):
    def split_on_spaces(text):
        return split(text, " ")

    base_dir = tmp_path_factory.mktemp("function")
    NaiveBayes.fit(textbook.training, TextPreprocessor(split_on_spaces)).save(
        model_path := f"{base_dir}/model"
    )
    assert (
        score_texts(model_path, textbook.unseen, f"{base_dir}/scores", split_on_spaces)
        .first()
        .n_known
        == 5
    )
    assert (
        explain_texts(
            model_path, textbook.unseen, "id", f"{base_dir}/why", split_on_spaces
        ).count()
        == 3
    )
