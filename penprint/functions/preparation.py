"""Text preprocessing that extracts terms for term matrices and models."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    expr,
)

from penprint.functions import tokens
from penprint.functions.arrays import ngrams, remove_words
from penprint.functions.stemming import stem_tokens

TOKENIZERS = ("full", "words", "tweets")
_CUSTOM_TOKENIZER = "own"

# A function from a text column to a column of string arrays.
Tokenizer = Callable[[Column], Column]


@dataclass(frozen=True)
class SqlTokenizer:
    """A tokenizer defined by a SQL expression over `text`, which is saved with the model.

    Example: `split(lower(text), ';')`. A loaded model executes this expression, and SQL can call
    Java methods, so only load models that you trust.
    """

    expression: str

    def __call__(self, text: Column) -> Column:
        tokenize = expr(f"text -> ({self.expression}\n)")
        return call_function("transform", array(text), tokenize)[0]


@dataclass(frozen=True)
class TextPreprocessor:
    """Tokenize, filter, stem and generate n-grams, in that order.

    The tokenizer is one of `TOKENIZERS` (all of which lowercase), a `SqlTokenizer` or any function.
    Models are saved with their preprocessor, so training and inference preprocess text identically.
    """

    tokenizer: str | Tokenizer = "full"
    stop_words: tuple[str, ...] = ()
    drop_links: bool = False
    drop_punctuation: bool = False
    stem: bool = False
    ngram_sizes: tuple[int, ...] = (1,)

    def __post_init__(self) -> None:
        if self.tokenizer not in TOKENIZERS and not callable(self.tokenizer):
            raise ValueError(
                f"tokenizer must be a function or in {TOKENIZERS}: {self.tokenizer!r}"
            )
        if min(self.ngram_sizes, default=0) < 1:
            raise ValueError(
                f"ngram_sizes must be positive numbers: {self.ngram_sizes!r}"
            )

    @classmethod
    def raw(cls) -> Self:
        """Create a preprocessor that keeps every token, including punctuation and links."""
        return cls()

    @classmethod
    def bigrams(cls) -> Self:
        """Create a preprocessor that emits every pair of adjacent tokens."""
        return cls(ngram_sizes=(2,))

    @classmethod
    def clean(cls, stop_words: Iterable[str]) -> Self:
        """Create the Naive Bayes preprocessor, which drops links, punctuation and stop words."""
        return cls(stop_words=tuple(stop_words), drop_links=True, drop_punctuation=True)

    @classmethod
    def stemmed(cls, stop_words: Iterable[str]) -> Self:
        """Create a preprocessor that drops stop words and emits stemmed unigrams and bigrams."""
        return cls(stop_words=tuple(stop_words), stem=True, ngram_sizes=(1, 2))

    @classmethod
    def tweet_words(cls, stop_words: Iterable[str] = ()) -> Self:
        """Create the lasso, tree and SVM preprocessor, which keeps # and @ prefixes on words."""
        return cls(tokenizer="tweets", stop_words=tuple(stop_words))

    @classmethod
    def from_dict(
        cls, config: Mapping[str, Any], tokenizer: Tokenizer | None = None
    ) -> Self:
        """Deserialize the output of `to_dict`, including after a JSON round trip."""
        settings = {
            k: tuple(v) if isinstance(v, list) else v for k, v in config.items()
        }
        if isinstance(settings["tokenizer"], Mapping):
            settings["tokenizer"] = SqlTokenizer(**settings["tokenizer"])
        if (settings["tokenizer"] == _CUSTOM_TOKENIZER) != (tokenizer is not None):
            raise ValueError(
                "pass a tokenizer if and only if the recipe was saved with your own"
            )
        return cls(**settings | {"tokenizer": tokenizer or settings["tokenizer"]})

    def to_dict(self) -> dict[str, Any]:
        """Serialize the settings. A custom Python tokenizer is replaced by a placeholder."""
        if isinstance(self.tokenizer, SqlTokenizer):
            return vars(self) | {"tokenizer": vars(self.tokenizer)}
        return vars(self) | (
            {"tokenizer": _CUSTOM_TOKENIZER} if callable(self.tokenizer) else {}
        )

    def with_ngrams(self, *sizes: int) -> Self:
        """Return a copy that uses the given n-gram sizes."""
        return replace(self, ngram_sizes=sizes)

    @property
    def joins_tokens(self) -> bool:
        """Whether a term can contain multiple tokens."""
        return max(self.ngram_sizes) > 1

    @property
    def stops_at_white_space(self) -> bool:
        """Whether terms are guaranteed not to span whitespace."""
        return not (self.joins_tokens or callable(self.tokenizer))

    def terms(self, text: Column | str = "text") -> Column:
        """Extract the terms of a text as an array, keeping duplicates."""
        if self.tokenizer == "full":
            return self._refine(
                tokens.lower_tokens(text, self.drop_links, self.drop_punctuation)
            )
        return self.terms_among(self.all_tokens(text))

    def all_tokens(self, text: Column | str = "text") -> Column:
        """Run only the tokenizer. Preprocessors with the same tokenizer can share the result."""
        if callable(self.tokenizer):
            raw_tokens = self.tokenizer(col(text) if isinstance(text, str) else text)
            return array_compact(coalesce(raw_tokens, array()))
        if self.tokenizer == "full":
            return tokens.lower_tokens(text, drop_links=False, drop_punctuation=False)
        return (
            tokens.plain_words(text)
            if self.tokenizer == "words"
            else tokens.tweet_words(text)
        )

    def terms_among(self, token_array: Column) -> Column:
        """Extract terms from the output of `all_tokens`."""
        if self.drop_links:
            token_array = F.filter(token_array, lambda token: ~tokens.is_link(token))
        if self.drop_punctuation:
            token_array = F.filter(
                token_array, lambda token: ~tokens.is_punctuation(token)
            )
        return self._refine(token_array)

    def _refine(self, words: Column) -> Column:
        terms = remove_words(words, self.stop_words)
        if self.stem:
            terms = stem_tokens(terms)
        return ngrams(terms, self.ngram_sizes) if self.joins_tokens else terms
