"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes by their leading bytes, which is enough to rank most of them.
Groups still tied at the shallow depth tend to share long prefixes, so each is sorted with a blind
trie.
"""

from collections.abc import Iterator

import numpy as np

from cohortlake.llm.support.arrays import mark_run_starts, concat_ranges, find_runs

SHALLOW_DEPTH = 21

# A sort key is seven text bytes plus a length byte, so a prefix sorts before longer strings.
_KEY_BYTES = 7
_LEADING_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)


def rank_suffixes(
    text: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Rank the given suffixes of ``text``, each truncated to its length.

    A suffix's rank is the number of smaller suffixes, so equal suffixes share a rank. Sorting
    ``starts`` by rank gives the suffix array.
    """
    ranks = _multikey_quicksort(text, starts, lengths, shallow_depth)
    order = np.argsort(ranks)
    group_starts, group_sizes = find_runs(mark_run_starts(ranks[order]))
    group_starts = group_starts[group_sizes > 1]
    group_sizes = group_sizes[group_sizes > 1]
    tied_indices = order[concat_ranges(group_starts, group_sizes)]
    bounds = zip(
        starts[tied_indices].tolist(),
        (starts[tied_indices] + lengths[tied_indices]).tolist(),
    )
    suffixes = [text[start:end] for start, end in bounds]
    local_ranks = [0] * len(tied_indices)
    group_start = 0
    for group_size in group_sizes.tolist():
        num_smaller = 0
        for leaf in iter_blind_trie_leaves(
            suffixes[group_start : group_start + group_size]
        ):
            for index in leaf:
                local_ranks[group_start + index] = num_smaller
            num_smaller += len(leaf)
        group_start += group_size
    ranks[tied_indices] += np.array(local_ranks, np.int64)
    return ranks


def _multikey_quicksort(
    text: bytes, starts: np.ndarray, lengths: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank by the first ``max_depth`` bytes, three-way partitioning all tied groups in each pass."""
    words = np.ndarray(len(text) + 1, ">u8", text + bytes(8), strides=(1,)).astype(
        np.uint64
    )
    ranks, depths = np.zeros((2, len(starts)), np.int64)
    rng = np.random.default_rng(0)

    def read_sort_keys(indices: np.ndarray) -> np.ndarray:
        offsets = np.minimum(depths[indices], lengths[indices])
        key_lengths = np.minimum(lengths[indices] - offsets, _KEY_BYTES)
        return words[starts[indices] + offsets] & _LEADING_BYTE_MASKS[
            key_lengths
        ] | key_lengths.astype(np.uint64)

    # Each unresolved group is contiguous in ``active_indices``.
    active_indices = np.arange(len(starts))
    keys = read_sort_keys(active_indices)
    while len(active_indices):
        active_ranks = ranks[active_indices]
        active_keys = keys[active_indices]
        group_starts, group_sizes = find_runs(mark_run_starts(active_ranks))
        pivots = np.repeat(
            active_keys[group_starts + rng.integers(group_sizes)], group_sizes
        )
        group_ranks = active_ranks[group_starts]
        partitions = []
        for compare in (np.less, np.equal, np.greater):
            mask = compare(active_keys, pivots)
            partition = active_indices.compress(mask)
            counts = np.add.reduceat(mask, group_starts)
            ranks[partition] = np.repeat(group_ranks, counts)
            group_ranks += counts
            partition = partition.compress(np.repeat(counts > 1, counts))
            if compare is np.equal:
                depths[partition] += _KEY_BYTES
                partition = partition.compress(depths[partition] < max_depth)
                keys[partition] = read_sort_keys(partition)
            partitions.append(partition)
        active_indices = np.concatenate(partitions)
    return ranks


def iter_blind_trie_leaves(strings: list[bytes]) -> Iterator[list[int]]:
    """Yield the indices of each distinct string, in lexicographic order of the strings.

    An internal node holds a byte offset and its children, keyed by their byte at that offset; a
    leaf is a list of indices. Bytes between branch offsets are not stored, so each string descends
    without checking them and is compared in full only once, against the leaf it reaches.
    """
    root = {b"": [0]}
    for index, string in enumerate(strings[1:], 1):
        node = root[b""]
        while isinstance(node, tuple):
            offset, children = node
            node = children.get(string[offset : offset + 1]) or next(
                iter(children.values())
            )
        leaf_string = strings[node[0]]
        if string == leaf_string:
            node.append(index)
            continue
        prefix_length = _common_prefix_length(string, leaf_string)
        parent, label = root, b""
        while isinstance(node := parent[label], tuple) and node[0] < prefix_length:
            parent = node[1]
            label = string[node[0] : node[0] + 1]
        if isinstance(node, list) or node[0] > prefix_length:
            node = parent[label] = (
                prefix_length,
                {leaf_string[prefix_length : prefix_length + 1]: node},
            )
        node[1][string[prefix_length : prefix_length + 1]] = [index]
    stack = [root[b""]]
    while stack:
        if isinstance(node := stack.pop(), list):
            yield node
        else:
            stack.extend(map(node[1].get, sorted(node[1], reverse=True)))


def _common_prefix_length(first: bytes, second: bytes) -> int:
    min_length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:min_length]) ^ int.from_bytes(second[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8
