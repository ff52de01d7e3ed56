"""Simple, unoptimized reference implementations used as test oracles."""

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from itertools import groupby

import numpy as np


def _get_char_category(char: str) -> str:
    return "Z" if char in "\t\n\v\f\r" else unicodedata.category(char)[0]


def is_punctuation(token: str) -> bool:
    return all(_get_char_category(char) == "P" for char in token)


def _find_word_end(text: str, pos: int) -> int:
    """Return the end offset of the word starting at `pos`, or `pos` if no word starts there."""
    if _get_char_category(text[pos]) not in "LN" and text[pos] != "_":
        return pos
    while True:
        is_joiner = text[pos] in "'’." and _get_char_category(text[pos + 1]) in "LN"
        if not (
            _get_char_category(text[pos]) in "LMN" or text[pos] == "_" or is_joiner
        ):
            return pos
        pos += 1


def _find_token_end(text: str, pos: int) -> int:
    for scheme in ("http://", "https://"):
        end = pos + len(scheme)
        if (
            text[pos:end].isascii()
            and text[pos:end].lower() == scheme
            and _get_char_category(text[end]) != "Z"
        ):
            while _get_char_category(text[end]) != "Z":
                end += 1
            return end
    start = pos + (text[pos] in "#@")
    end = _find_word_end(text, start)
    if end == start:
        return pos + 1
    while text[end] == "-" and _find_word_end(text, end + 1) > end + 1:
        end = _find_word_end(text, end + 1)
    return end


def pieces(text: str | None) -> list[str]:
    """Split text into full tokens and single whitespace characters using a character scan."""
    padded, pos, tokens = (text or "") + "  ", 0, []
    while pos < len(padded) - 2:
        end = _find_token_end(padded, pos)
        tokens.append(padded[pos:end])
        pos = end
    return tokens


def full_tokens(text: str | None) -> list[str]:
    return [piece for piece in pieces(text) if _get_char_category(piece[0]) != "Z"]


def features(text: str | None) -> list[str]:
    return [
        token for token in dict.fromkeys(full_tokens(text)) if not is_punctuation(token)
    ]


def _is_url_or_punctuation(token: str) -> bool:
    return token.startswith(("http://", "https://")) or is_punctuation(token)


def extract_clean_terms(text: str | None, stop_words: Collection[str]) -> list[str]:
    lowercased = [token.lower() for token in full_tokens(text)]
    return [
        token
        for token in lowercased
        if not _is_url_or_punctuation(token) and token not in stop_words
    ]


def tweet_words(text: str | None) -> list[str]:
    runs = groupby((text or "").lower(), lambda char: _get_char_category(char) == "Z")
    words = ["".join(run) for is_space, run in runs if not is_space]
    return [
        "".join(
            c
            for i, c in enumerate(word)
            if _get_char_category(c) != "P" or (i == 0 and c in "#@")
        )
        for word in words
        if not _is_url_or_punctuation(word)
    ]


def split_sentences(text: str | None) -> list[str]:
    sentences = [""]
    for char in text or "":
        is_terminated = sentences[-1].rstrip("\"')”’").endswith((".", "!", "?"))
        if char in "\r\n" or (char in " \t" and is_terminated):
            sentences.append("")
        else:
            sentences[-1] += char
    whitespace = "".join(
        char for char in set(text or "") if _get_char_category(char) == "Z"
    )
    return [
        sentence.strip(whitespace)
        for sentence in sentences
        if sentence.strip(whitespace)
    ]


def compute_bayes_weights(
    documents: Iterable[tuple[list[str], bool]],
) -> dict[str, float]:
    """Compute each training term's log-odds contribution with add-one smoothing."""
    counts = {True: Counter(), False: Counter()}
    for terms, label in documents:
        counts[label].update(terms)
    vocabulary = counts[True].keys() | counts[False].keys()
    smoothed_totals = {
        label: counter.total() + len(vocabulary) for label, counter in counts.items()
    }
    return {
        term: math.log((counts[True][term] + 1) / smoothed_totals[True])
        - math.log((counts[False][term] + 1) / smoothed_totals[False])
        for term in vocabulary
    }


def logistic(log_odds):
    return np.exp(-np.logaddexp(0, -np.asarray(log_odds)))


def fit_ridge(
    masks: np.ndarray, response: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit the weighted ridge surrogate by least squares; return (coefficients, intercept, loss)."""
    return make_ridge_fitter(masks, response)(list(range(masks.shape[1])))


def make_ridge_fitter(masks: np.ndarray, response: np.ndarray) -> Callable:
    """Return a function that fits the surrogate model on a subset of the columns of `masks`."""
    weights = np.sqrt(masks.mean(axis=1))
    weights /= weights.sum()
    design = np.column_stack([masks, np.ones(len(masks))])
    gram = (design.T * weights) @ design
    moments = design.T @ (weights * response)

    def fit(columns: list[int]) -> tuple[np.ndarray, float, float]:
        indices = [*columns, -1]
        penalty = np.diag([0.001] * len(columns) + [0])
        solution = np.linalg.solve(
            gram[np.ix_(indices, indices)] + penalty, moments[indices]
        )
        return (
            solution[:-1],
            solution[-1],
            weights @ response**2 - solution @ moments[indices],
        )

    return fit


def forward_select(fit: Callable, n_columns: int, max_features: int) -> list[int]:
    """Run forward feature selection, refitting the model for every candidate."""
    selected = []
    for _ in range(min(max_features, n_columns)):
        candidates = [column for column in range(n_columns) if column not in selected]
        selected.append(min(candidates, key=lambda column: fit([*selected, column])[2]))
    return selected


def compute_roc_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return (np.sign(pairwise_diffs).mean() + 1) / 2
