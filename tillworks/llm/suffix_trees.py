"""Word-level substring deduplication using a suffix tree partitioned by prefix.

The tree indexes the suffixes that start at an anchor. Each anchor is therefore a prefix of its
suffixes and its group forms one subtree. The prefix is extended wherever a subtree would not fit in
memory (Mansour et al., "ERA", 2011). The suffixes below a deep internal node share a right-maximal
repeat. A second tree, built over the words preceding each suffix, gives its left extension (as with
the sparse indexes of Khan et al., 2009). The resulting maximal repeats are removed if they span at
least one window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import WordTokens, sizes_to_offsets
from tillworks.llm.repeats import MAX_GROUP_SIZE, MatchStrategy, remove_repeats

NO_NODE = -1


class SuffixTree:
    """A compacted suffix trie, built top-down one level at a time.

    Leaf `i` represents `lengths[i]` symbols from `starts[i]` in the direction of `step`, followed
    by a unique terminator. Internal nodes have a `parent` and a `depth` in symbols; node 0 is the
    root.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        step: int = 1,
    ):
        self.leaf_parent = np.zeros(len(starts), np.int64)
        parent, depth = np.zeros((2, len(starts) + 1), np.int64)
        leaves = np.arange(len(starts))
        edges = np.zeros(len(starts), np.int64)
        num_nodes, level = 1, 0
        while len(leaves):
            next_symbols = symbols.take(starts[leaves] + step * level, mode="clip")
            next_symbols = np.where(
                lengths[leaves] > level, next_symbols, 1 << 31 | leaves
            )
            branch_keys, branch_ids, sizes = np.unique(
                edges << 32 | next_symbols, return_inverse=True, return_counts=True
            )
            is_split = np.bincount(branch_keys >> 32) > 1
            split_leaves = leaves[is_split[edges]]
            new_nodes = (num_nodes + np.cumsum(is_split) - 1)[edges[is_split[edges]]]
            parent[new_nodes], depth[new_nodes] = self.leaf_parent[split_leaves], level
            self.leaf_parent[split_leaves] = new_nodes
            leaves = leaves[sizes[branch_ids] > 1]
            edges = branch_ids[sizes[branch_ids] > 1]
            num_nodes = num_nodes + np.count_nonzero(is_split)
            level = level + 1
        self.parent = parent[:num_nodes]
        self.depth = depth[:num_nodes]

    def deep_ancestors(self, min_depth: int) -> np.ndarray:
        """Return each leaf's highest ancestor with a depth of at least `min_depth`, or `NO_NODE`.

        Two leaves share this ancestor if and only if their first `min_depth` symbols are equal.
        """
        is_deep = self.depth >= min_depth
        ancestors = np.where(
            is_deep[self.parent], self.parent, np.arange(len(self.parent))
        )
        while not np.array_equal(ancestors[ancestors], ancestors):
            ancestors = ancestors[ancestors]
        return np.where(is_deep, ancestors, NO_NODE)[self.leaf_parent]


def _find_repeats(
    runs: WordTokens, _: np.ndarray, leads: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier window.

    Suffixes share a window if they have a common ancestor in each tree and the two depths add up
    to at least `window`.
    """
    symbols = runs.numbered()[0]
    run_lengths = np.diff(runs.bounds)
    anchors = runs.bounds[:-1] + leads
    right_tree = SuffixTree(symbols, anchors, run_lengths - leads)
    left_tree = SuffixTree(symbols, anchors - 1, leads, step=-1)
    window_offsets = sizes_to_offsets(run_lengths - window + 1)
    is_repeated = np.zeros(window_offsets[-1], bool)
    for left_depth in range(leads.max() + 1):
        left = left_tree.deep_ancestors(left_depth)
        right = right_tree.deep_ancestors(window - left_depth)
        leaves = np.flatnonzero((left != NO_NODE) & (right != NO_NODE))
        first_indices = np.unique((left << 32 | right)[leaves], return_index=True)[1]
        duplicates = np.delete(leaves, first_indices)
        is_repeated[window_offsets[duplicates] + leads[duplicates] - left_depth] = True
    return is_repeated


def remove_repeated_words(
    docs: DataFrame, window: int = 20, group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller `doc_id`, or starts at a lower
    offset in the same document. Matching is exact on words, ignores the whitespace between them,
    and runs against the original input. Adds `size` (the word count), `removed` (the maximal
    (start, stop) word ranges removed) and `kept` (the remaining text with its original whitespace).

    Null text is treated as empty, and null ids sort last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    `group_size` limits the number of leaves per subtree and does not affect the output.
    """
    deduplicated_df = remove_repeats(
        docs, MatchStrategy(WordTokens, window, _find_repeats), group_size
    )
    return deduplicated_df.withColumn("kept", F.col("kept").cast("string"))
