"""Feature mask sampling and variant rendering. These helpers run on executors, one text at a time."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa

MAX_EXHAUSTIVE_FEATURES = 16

# Sentinel id under which all segments with one fragment per variant are aggregated.
_PER_VARIANT = -1
_BYTES_PER_BATCH = 4 << 20
# Masks of up to this many features are deduplicated as integers. Longer masks rarely repeat.
_MASK_BITS = 62
_SHUFFLE_BATCH_SIZE = 1 << 15
# Segments with up to this many characters across all subsets render faster in pure Python.
_SHORT_TEXT_CHARS = 512


def _all_subsets(n: int) -> np.ndarray:
    """Return boolean masks for all subsets of `n` features. Row i holds the bits of i."""
    return (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(bool)


@dataclass(frozen=True)
class Sampling:
    """Sampling config: `n_variants` random variants per text, or every non-empty subset if `exhaustive`.

    A random variant keeps between one and all features. The subset size is drawn uniformly, followed
    by a uniform subset of that size. Sampling is deterministic given the seed and the text's id.
    """

    n_variants: int = 5_000
    seed: int = 1234
    exhaustive: bool = False

    def masks(self, case_id: int, n_features: int) -> np.ndarray:
        """Return one mask per variant, true for retained features. The first retains all of them."""
        if self.exhaustive:
            if n_features > MAX_EXHAUSTIVE_FEATURES:
                raise ValueError(
                    f"text {case_id} has too many features to try every subset"
                )
            return _all_subsets(n_features)[:0:-1]
        rng = np.random.default_rng([self.seed, case_id % 2**64])
        n_kept = rng.integers(1, n_features, self.n_variants, endpoint=True)
        n_kept[0] = n_features
        masks = np.arange(n_features) < n_kept[:, None]
        # NumPy shuffles word-sized integers faster than bytes, with the same random draws.
        for batch in np.array_split(masks, masks.size // _SHUFFLE_BATCH_SIZE + 1):
            int_batch = batch.astype(np.intp)
            batch[:] = rng.permuted(int_batch, axis=1, out=int_batch)
        return masks


def spell(
    pieces: Sequence[str], features: Sequence[str], masks: np.ndarray
) -> Iterator[pa.Array]:
    """Render `pieces` under each mask in batches, replacing each dropped feature with a space."""
    feature_index = {feature: i for i, feature in enumerate(features)}
    lengths = [len(piece.encode()) for piece in pieces]
    text_bytes = np.frombuffer("".join(pieces).encode(), np.uint8)
    byte_to_feature = np.repeat(
        [feature_index.get(piece, len(features)) for piece in pieces], lengths
    )
    is_piece_end = np.zeros(len(text_bytes), bool)
    is_piece_end[np.cumsum(lengths) - 1] = True

    batch_size = max(_BYTES_PER_BATCH // len(text_bytes), 1)
    for start in range(0, len(masks), batch_size):
        batch = masks[start : start + batch_size]
        is_kept = np.column_stack([batch, np.ones(len(batch), bool)]).take(
            byte_to_feature, axis=1
        )
        is_written = is_kept | is_piece_end
        offsets = np.append(0, is_written.sum(axis=1).cumsum()).astype(np.int32)
        output_bytes = np.where(is_kept, text_bytes, ord(" "))[is_written]
        yield pa.StringArray.from_buffers(
            len(batch), pa.py_buffer(offsets), pa.py_buffer(output_bytes)
        )


def _render_subsets(
    pieces: Sequence[str], features: Sequence[str], bitmasks: range
) -> list[str]:
    """Render the given rows of `_all_subsets`, like `spell` but in pure Python."""
    bits = {feature: 1 << i for i, feature in enumerate(features)}
    return [
        "".join([" " if bits.get(p, 0) & ~bitmask else p for p in pieces])
        for bitmask in bitmasks
    ]


class Variants:
    """The perturbed variants of one text, each represented as one fragment per segment.

    A segment (`stretch`) is a span of text that yields the same terms regardless of context, and a
    fragment is a masked rendering of it. Most segments contain a single feature, so thousands of
    variants share the same two fragments.
    """

    def __init__(self, case: Mapping, sampling: Sampling):
        self.case_id = case["case_id"]
        self.sampling = sampling
        self.features = case["features"]
        self.stretches = case["stretches"]
        self._columns = {feature: i for i, feature in enumerate(self.features)}

    @cached_property
    def masks(self) -> np.ndarray:
        """One boolean mask per variant, true for retained features."""
        return self.sampling.masks(self.case_id, len(self.features))

    @cached_property
    def _first_equals(self) -> np.ndarray:
        """Index of the representative rendered for each variant after deduplicating masks."""
        if len(self.features) > _MASK_BITS:
            return np.arange(len(self.masks))
        bitmasks = self.masks @ (1 << np.arange(len(self.features)))
        _, first_indices, inverse = np.unique(
            bitmasks, return_index=True, return_inverse=True
        )
        return first_indices[inverse]

    @property
    def weights(self) -> np.ndarray:
        """Each variant's cosine similarity to the original text."""
        return np.sqrt(self.masks.sum(axis=1) / len(self.features))

    def _columns_in(self, stretch: int) -> list[int]:
        return sorted(
            {self._columns[p] for p in self.stretches[stretch] if p in self._columns}
        )

    def fragments(self, share: int, n_shards: int) -> Iterator[dict]:
        """Yield (stretch, fragment, text) batches for every `n_shards`-th fragment from offset `share`.

        A segment is rendered once per subset of its features or, if there are more subsets than
        variants, once per deduplicated variant.
        """
        batch, n_bytes = {"stretch": [], "fragment": [], "text": []}, 0
        for stretch in range(len(self.stretches)):
            for group_id, fragment_ids, texts, size in self._spell(
                stretch, slice(share, None, n_shards)
            ):
                batch["stretch"] += [group_id] * len(texts)
                batch["fragment"] += fragment_ids
                batch["text"] += texts
                if (n_bytes := n_bytes + size) >= _BYTES_PER_BATCH:
                    yield batch
                    batch, n_bytes = {name: [] for name in batch}, 0
        yield batch

    def _spell(
        self, stretch: int, share: slice
    ) -> Iterator[tuple[int, Iterable, list[str], int]]:
        """Render a segment's fragments in batches of (aggregation key, fragment ids, texts, byte size)."""
        pieces = self.stretches[stretch]
        columns = self._columns_in(stretch)
        features = [self.features[i] for i in columns]
        n_subsets = 2 ** len(columns)
        is_enumerated = n_subsets <= self.sampling.n_variants
        if is_enumerated and n_subsets * sum(map(len, pieces)) <= _SHORT_TEXT_CHARS:
            texts = _render_subsets(
                pieces, features, fragment_ids := range(n_subsets)[share]
            )
            yield stretch, fragment_ids, texts, len("".join(texts).encode())
            return
        masks = _all_subsets(len(columns)) if is_enumerated else self.masks[:, columns]
        fragment_ids = (
            np.arange(len(masks)) if is_enumerated else np.unique(self._first_equals)
        )[share]
        group_id = stretch if is_enumerated else _PER_VARIANT
        id_iter = iter(fragment_ids.tolist())
        for texts in spell(pieces, features, masks[fragment_ids]):
            yield group_id, list(
                islice(id_iter, len(texts))
            ), texts.to_pylist(), texts.nbytes

    def choices(self, stretch: int) -> np.ndarray:
        """Return the fragment id that each variant uses for the given segment."""
        if stretch == _PER_VARIANT:
            return self._first_equals
        columns = self._columns_in(stretch)
        return self.masks[:, columns] @ (1 << np.arange(len(columns)))

    def sum_inputs(self, inputs: Sequence[Mapping]) -> dict[int, np.ndarray]:
        """Sum the `values` of each segment's `fragments` by slot and variant."""
        sums = {}
        for entry in inputs:
            fragment_ids = self.choices(entry["stretch"])
            fragment_values = np.bincount(
                entry["fragments"], entry["values"], fragment_ids.max() + 1
            )
            sums[entry["slot"]] = (
                sums.get(entry["slot"], 0.0) + fragment_values[fragment_ids]
            )
        return sums
