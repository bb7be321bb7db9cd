"""Set similarity join between two bounded groups of ordered token sets, using a prefix tree.

The indexed side is stored as a tree whose edges are token runs from the sets' prefixes. The probe
side traverses it as a batch, so the overlap with an edge is computed once for the whole subtree. A
probe is pruned once its remaining tokens, or the subtree's, can't reach the similarity threshold.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.batches import lengths_to_offsets


class TokenSets(NamedTuple):
    """Flattened token sets; set ``i`` is ``tokens[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    starts: np.ndarray
    tokens: np.ndarray
    remaining: np.ndarray


class Node(NamedTuple):
    """A prefix tree node with its incoming edge, children and pruning bounds."""

    edge: slice
    ending: list[int]
    children: list["Node"]
    least_size: int
    most_remaining: int


def read_token_sets(rows: pa.StructArray) -> TokenSets:
    """Read sets from structs of ``id``, ``size``, ``copies``, ``tokens`` and ``remaining``."""
    scalar_fields = (rows.field(name).to_numpy() for name in ("id", "size", "copies"))
    list_fields = (
        rows.field(name).flatten().to_numpy() for name in ("tokens", "remaining")
    )
    return TokenSets(
        *scalar_fields,
        lengths_to_offsets(pc.list_value_length(rows.field("tokens")).to_numpy()),
        *list_fields
    )


def summarize_links(
    indexed: TokenSets, queries: TokenSets, threshold_percent: int
) -> list[tuple[int, ...]]:
    """Return (id, minimum id in its local component, total copies of its matches) per linked set.

    If ``queries`` is empty, the indexed sets are self-joined. Links are counted and components
    merged incrementally, so the result has one entry per set even if every pair matches.
    """
    probes = queries if len(queries.ids) else indexed
    ids = np.r_[indexed.ids, queries.ids]
    probe_offset = len(ids) - len(probes.ids)
    component_ids = ids.copy()
    match_counts = np.zeros(len(ids), np.int64)
    for member, matches in find_links(indexed, probes, threshold_percent):
        if probes is indexed:
            matches = matches[matches < member]
        match_counts[member] += probes.copies[matches].sum()
        match_counts[probe_offset + matches] += indexed.copies[member]
        linked_components = np.append(
            component_ids[probe_offset + matches], component_ids[member]
        )
        if linked_components.min() < linked_components.max():
            component_ids[np.isin(component_ids, linked_components)] = (
                linked_components.min()
            )
    return [
        tuple(entry)
        for entry in np.c_[ids, component_ids, match_counts][match_counts > 0].tolist()
    ]


def find_links(
    indexed: TokenSets, probes: TokenSets, threshold_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set index, probe indices) for pairs whose Jaccard similarity meets the threshold."""
    vocab, token_codes = np.unique(indexed.tokens, return_inverse=True)
    weights = indexed.remaining - _compute_suffix_weights(indexed)
    probe_indices = np.repeat(np.arange(len(probes.ids)), np.diff(probes.starts))
    vocab_positions = np.searchsorted(vocab, probes.tokens)
    in_vocab = vocab.take(vocab_positions, mode="clip") == probes.tokens
    has_token = np.zeros((len(vocab), len(probes.ids)), bool)
    has_token[vocab_positions[in_vocab], probe_indices[in_vocab]] = True
    stride = len(vocab) + 1
    search_keys = probe_indices * stride + vocab_positions
    cumulative_weights = lengths_to_offsets(
        probes.remaining - _compute_suffix_weights(probes)
    )

    def meets_threshold(
        overlap: np.ndarray, candidates: np.ndarray, size: int
    ) -> np.ndarray:
        return (100 + threshold_percent) * overlap >= threshold_percent * (
            probes.sizes[candidates] + size
        )

    all_probes = np.arange(len(probes.ids))
    stack = [(build_tree(indexed), all_probes, np.zeros_like(all_probes))]
    while stack:
        node, active, overlap = stack.pop()
        edge_codes = token_codes[node.edge]
        if len(edge_codes):
            overlap = overlap + np.einsum(
                "t,tw->w", weights[node.edge], has_token[edge_codes][:, active]
            )
            suffix_starts = np.searchsorted(
                search_keys, active * stride + edge_codes[-1], side="right"
            )
            suffix_weights = (
                cumulative_weights[probes.starts[active + 1]]
                - cumulative_weights[suffix_starts]
            )
            can_match = meets_threshold(
                overlap + np.minimum(suffix_weights, node.most_remaining),
                active,
                node.least_size,
            )
            active, overlap = active[can_match], overlap[can_match]
        if len(active):
            for member in node.ending:
                yield member, active[
                    meets_threshold(overlap, active, indexed.sizes[member])
                ]
            stack.extend((child, active, overlap) for child in node.children)


def build_tree(sets: TokenSets) -> Node:
    """Build a compressed prefix tree, collapsing each non-branching token chain into one edge."""
    token_lists = np.split(sets.tokens, sets.starts[1:-1])
    # Tokens are non-negative, so their big-endian bytes sort in numeric order.
    members = sorted(
        range(len(token_lists)),
        key=lambda member: token_lists[member].astype(">i8").tobytes(),
    )
    roots: list[Node] = []
    stack = [(roots, members, 0)]
    while stack:
        siblings, members, depth = stack.pop()
        first = token_lists[members[0]]
        last = token_lists[members[-1]]
        end = min(len(first), len(last))
        mismatches = np.flatnonzero(first[depth:end] != last[depth:end])
        end = depth + mismatches[0] if len(mismatches) else end
        child_members = [member for member in members if len(token_lists[member]) > end]
        start = sets.starts[members[0]]
        node = Node(
            edge=slice(start + depth, start + end),
            ending=members[: len(members) - len(child_members)],
            children=[],
            least_size=sets.sizes[members].min(),
            most_remaining=sets.remaining[sets.starts[child_members] + end].max(
                initial=0
            ),
        )
        siblings.append(node)
        for _, branch in groupby(
            child_members, lambda member, position=end: token_lists[member][position]
        ):
            stack.append((node.children, list(branch), end))
    return roots[0]


def _compute_suffix_weights(sets: TokenSets) -> np.ndarray:
    """Return, for each token, the total weight of the tokens after it in its set."""
    suffix_weights = np.roll(sets.remaining, -1)
    suffix_weights[sets.starts[1:] - 1] = 0
    return suffix_weights
