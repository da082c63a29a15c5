"""Vectorised two-pointer merge of the token boundaries of two tokenizations, over a batch of documents.

Each document is a vector lane with a pointer into each token list. A step aligns the lane's two current tokens and
advances the pointer of the one that ends first. If both end at the same offset, both advance, marking a shared
boundary. Finished lanes are dropped from the state, so the work scales with the number of aligned pairs rather than
with the longest document.
"""

import numpy as np

# Bit flags for the pointer that advances after an aligned pair: A, B, or both (CUT) at a shared boundary.
NEXT_A, NEXT_B = 1, 2
CUT = NEXT_A | NEXT_B

# Documents with more tokens than this are split across lanes, so that a long one does not become a straggler.
LANE_TOKENS = 512


def merge_token_boundaries(
    a_offsets: np.ndarray, b_offsets: np.ndarray, a_doc_offsets: np.ndarray
) -> np.ndarray:
    """Return the step (``NEXT_A``, ``NEXT_B`` or ``CUT``) after each aligned token pair, in text order.

    Token ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]`` of the concatenated texts and must not be empty.
    ``a_doc_offsets`` gives the document boundaries as token indices into A. They must fall on the same bytes in B.
    """
    a_ends, b_ends = a_offsets[1:], b_offsets[1:]
    position_in_doc = np.arange(len(a_ends)) - np.repeat(
        a_doc_offsets[:-1], np.diff(a_doc_offsets)
    )
    lane_starts = np.flatnonzero(position_in_doc % LANE_TOKENS == 0)
    state = np.stack(
        [
            lane_starts,
            np.searchsorted(b_ends, a_offsets[lane_starts], "right"),
            np.append(lane_starts, len(a_ends))[1:],
        ]
    )

    # The sum of the two pointers strictly increases, so it gives each pair a unique output index in text order.
    steps = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while state.size:
        a, b, stop = state
        end_diff = a_ends[a] - b_ends[b]
        advance_a = (end_diff <= 0).view(np.uint8)
        advance_b = (end_diff >= 0).view(np.uint8)
        steps[a + b] = NEXT_A * advance_a + NEXT_B * advance_b
        a += advance_a
        b += advance_b
        if not (is_active := a < stop).all():
            state = state.compress(is_active, axis=1)
    return steps[steps != 0]


def linked_token_positions(steps: np.ndarray, side: int) -> np.ndarray:
    """Return each aligned pair's token index on the given ``side`` (``NEXT_A`` or ``NEXT_B``)."""
    advances = (steps & side) // side
    return np.cumsum(advances, dtype=np.int64) - advances
