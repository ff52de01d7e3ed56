"""Merkle tree blocks: aligned subtrees, each stored as one array in van Emde Boas order.

A subtree is split at half its height. The top subtree is stored first, followed by the bottom
subtrees from left to right, each laid out recursively (Prokop, Cache-oblivious algorithms, 1999).
A leaf-to-root path then touches few cache lines or pages, regardless of their size, and a node's
offset can be computed directly from its level and index.
"""

from binascii import hexlify
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

from penprint.llm.batches import (
    split_bytes,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    to_lists,
    to_struct,
)

DIGEST_BYTES = 32
_DIGEST_DTYPE = np.dtype((np.void, DIGEST_BYTES))
_DIGEST_HEX_LENGTH = 2 * DIGEST_BYTES


@dataclass(frozen=True)
class BlockLayout:
    """Layout of a block with up to `arity` children per node and `height` levels of hashing."""

    arity: int = 3
    height: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.height < 1 or self.width > 1 << 20:
            raise ValueError(
                "a node needs two children or more, and a block 2 to 2^20 leaves"
            )

    @property
    def width(self) -> int:
        """The number of leaves in a full block."""
        return self.arity**self.height

    def heights(self, n_leaves: np.ndarray) -> np.ndarray:
        """Return the block height for trees with `n_leaves` leaves. A single leaf is its own root."""
        return np.searchsorted(self.arity ** np.arange(self.height), n_leaves)

    def size(self, n_levels: np.ndarray) -> np.ndarray:
        """Return the number of nodes in a full tree with `n_levels` levels."""
        return (self.arity**n_levels - 1) // (self.arity - 1)

    def address(
        self, height: np.ndarray, level: np.ndarray, index: np.ndarray
    ) -> np.ndarray:
        """Return the offset within its block of the node at `level` and `index`, both zero-based.

        Leaves are at level 0. The root is at offset 0.
        """
        n_levels = height + 1
        depth = height - level
        offset = np.zeros_like(index)
        while np.any(n_levels > 1):
            top_levels = n_levels // 2
            in_bottom = depth >= top_levels
            subtree, local_index = np.divmod(
                index, self.arity ** np.maximum(depth - top_levels, 0)
            )
            offset = offset + in_bottom * (
                self.size(top_levels) + subtree * self.size(n_levels - top_levels)
            )
            n_levels = np.where(in_bottom, n_levels - top_levels, top_levels)
            depth = depth - in_bottom * top_levels
            index = np.where(in_bottom, local_index, index)
        return offset

    def build(self, leaves: pa.ListArray, heights: np.ndarray) -> pa.Array:
        """Build each block's node array from its hex leaf digests. Missing nodes are zero-filled.

        A parent is the SHA-256 of its children's concatenated hex digests, even with a single child.
        """
        block_offsets = counts_to_offsets(self.size(heights + 1))
        nodes = np.zeros(block_offsets[-1], _DIGEST_DTYPE)

        def get_node_offsets(level: int, counts: np.ndarray) -> np.ndarray:
            blocks = counts_to_parent_indices(counts)
            return block_offsets[blocks] + self.address(
                heights[blocks], level, ranges(0, counts)
            )

        counts = leaves.value_lengths().to_numpy()
        digests = bytes.fromhex("".join(leaves.flatten().to_pylist()))
        nodes[get_node_offsets(0, counts)] = np.frombuffer(digests, _DIGEST_DTYPE)
        for level in range(heights.max(initial=0)):
            counts = counts * (heights > level)
            hex_digests = hexlify(nodes[get_node_offsets(level, counts)].tobytes())
            group_starts = _DIGEST_HEX_LENGTH * np.flatnonzero(
                ranges(0, counts) % self.arity == 0
            )
            group_bounds = pairwise([*group_starts.tolist(), len(hex_digests)])
            digests = b"".join(
                sha256(hex_digests[start:stop]).digest() for start, stop in group_bounds
            )
            counts = -(-counts // self.arity)
            nodes[get_node_offsets(level + 1, counts)] = np.frombuffer(
                digests, _DIGEST_DTYPE
            )
        return split_bytes(pa.binary(), nodes.tobytes(), DIGEST_BYTES * block_offsets)

    def siblings(
        self,
        node_arrays: pa.Array,
        heights: np.ndarray,
        n_leaves: np.ndarray,
        leaf_indices: pa.ListArray,
    ) -> pa.ListArray:
        """Return a proof for each block's `leaf_indices`, with one step per level below the root.

        A step (before, after) holds the concatenated hex digests of the siblings to the left and
        right of the path.
        """
        nodes = np.frombuffer(b"".join(node_arrays.to_pylist()), _DIGEST_DTYPE)
        block_offsets = counts_to_offsets(self.size(heights + 1))
        leaf_blocks = leaf_indices.value_parent_indices().to_numpy()
        n_steps = heights[leaf_blocks]
        blocks, leaves = (
            np.repeat(array, n_steps)[:, None]
            for array in (leaf_blocks, leaf_indices.flatten())
        )

        levels = ranges(0, n_steps)[:, None]
        path_idx = leaves // self.arity**levels
        sibling_idx = path_idx - path_idx % self.arity + np.arange(self.arity)
        exists = sibling_idx * self.arity**levels < n_leaves[blocks]
        node_offsets = block_offsets[blocks] + self.address(
            heights[blocks], levels, sibling_idx
        )

        def concat_digests(mask: np.ndarray) -> pa.Array:
            hex_digests = hexlify(nodes[node_offsets[mask]].tobytes())
            return split_bytes(
                pa.string(),
                hex_digests,
                _DIGEST_HEX_LENGTH * counts_to_offsets(mask.sum(axis=1)),
            )

        steps = to_struct(
            before=concat_digests(sibling_idx < path_idx),
            after=concat_digests((sibling_idx > path_idx) & exists),
        )
        return to_lists(counts_to_offsets(n_steps), steps)
