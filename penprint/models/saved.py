"""Load a saved model of any kind."""

from pyspark.sql import SparkSession

from penprint.functions.preparation import TextPreprocessor, Tokenizer
from penprint.models.base import TextModel
from penprint.models.bayes import NaiveBayes
from penprint.models.linear import LinearModel
from penprint.models.multiclass import MulticlassBayes
from penprint.models.trees import BoostedTrees
from penprint.sources.store import Table

MODEL_CLASSES = {
    model.kind: model
    for model in (NaiveBayes, MulticlassBayes, LinearModel, BoostedTrees)
}


def load_model(
    spark: SparkSession, path: str, tokenizer: Tokenizer | None = None
) -> TextModel:
    """Load the model that `TextModel.save` wrote to `path`, including its text preprocessor.

    Python code is not serialized, so a tokenizer function must be passed again as `tokenizer`. A
    `SqlTokenizer` is saved with the model and restored automatically.
    """
    table = Table(spark, path)
    metadata = table.properties()
    if metadata.get("kind") not in MODEL_CLASSES:
        raise ValueError(f"the table at {path} is not a saved model")
    preprocessor = TextPreprocessor.from_dict(metadata["preparation"], tokenizer)
    return MODEL_CLASSES[metadata["kind"]](
        preprocessor, table.read(), **metadata["parameters"]
    )
