"""Shared pytest fixtures for the Spark session and test archives."""

import os
from types import SimpleNamespace

import pytest

from penprint.jobs.training import train_word_models
from penprint.models.saved import load_model
from penprint.plans import inputs
from penprint.session import start_session
from tests import archives

pytest_plugins = ["tests.side_by_side"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return archives.write_archive(
        tmp_path_factory.mktemp("awkward"), **archives.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = archives.write_archive(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def set_conf(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def textbook(spark):
    """The worked example from Manning, Raghavan and Schütze, Information Retrieval, chapter 13."""
    training_rows = [
        ("Chinese Beijing Chinese", True),
        ("Chinese Chinese Shanghai", True),
        ("Chinese Macao", True),
        ("Tokyo Japan Chinese", False),
    ]
    test_rows = [(5, "Chinese Chinese Chinese Tokyo Japan")]
    return SimpleNamespace(
        training=spark.createDataFrame(training_rows, "text string, label boolean"),
        unseen=spark.createDataFrame(test_rows, "id long, text string"),
    )


@pytest.fixture(scope="session")
def sample_features(spark, sample_dir):
    return inputs.build_word_features(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_models(spark, sample_dir, sample_features, tmp_path_factory):
    """Train all four model types on the sample archive, then save and reload them."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    paths = train_word_models(sample_features, model_dir)
    paths["bayes"] = inputs.fit_and_save_author_model(spark, sample_dir, model_dir)
    return {name: load_model(spark, path) for name, path in paths.items()}
