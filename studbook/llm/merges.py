"""Batch byte-pair encoding (BPE) by depth-first traversal of a trie of words.

The encoding of a prefix is the encoding of a shorter prefix followed by one last token. Storing the
last token at each trie node therefore describes the encodings of all prefixes, and it can be
computed from the last tokens of the node's ancestors. Shared prefixes are encoded only once.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from struct import pack

# Byte-level symbols lie below this code point. A word's last symbol is offset by it, which gives
# that symbol its own token and ensures that no word is a prefix of another.
_FINAL = 0x400

Trie = dict[str, tuple[str, "Trie | str"]]
"""Maps each edge's first symbol to its label and its child, either a node or a complete word."""


def build_trie(words: Iterable[str]) -> Trie:
    """Build a path-compressed (radix) trie from distinct, non-empty words."""
    root: Trie = {}
    for word in words:
        symbols = word[:-1] + chr(ord(word[-1]) + _FINAL)
        node, depth = root, 0
        while edge := node.get(symbols[depth]):
            label, child = edge
            if not symbols.startswith(label, depth):
                prefix_len = 1
                while label[prefix_len] == symbols[depth + prefix_len]:
                    prefix_len += 1
                label, child = label[:prefix_len], {
                    label[prefix_len]: (label[prefix_len:], child)
                }
                node[label[0]] = (label, child)
            node, depth = child, depth + len(label)
        node[symbols[depth]] = (symbols[depth:], word)
    return root


class MergeTable:
    """A tokenizer's BPE merges, indexed for incremental encoding one symbol at a time."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._symbols = {symbol: vocabulary[symbol] for symbol in alphabet} | {
            chr(ord(symbol) + _FINAL): vocabulary[symbol + word_end]
            for symbol in alphabet
        }
        n_ids = max(vocabulary.values()) + 1
        self._sizes = [1] * n_ids
        # (rank, merged token) for each merge, indexed by right token and then left token.
        self._merges: list[dict[int, tuple[int, int]]] = [{} for _ in range(n_ids)]
        # The right spine of each token's merge tree: its successive rightmost tokens, each with
        # the rank of the merge that consumes it.
        self._right_ends: list[tuple[tuple[int, float], ...]] = [()] * n_ids
        for token in self._symbols.values():
            self._right_ends[token] = ((token, math.inf),)
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if self._right_ends[merged] or not (
                self._right_ends[left] and self._right_ends[right]
            ):
                raise ValueError(
                    f"Merge {rank} repeats a token or precedes one of its parts."
                )
            self._sizes[merged] = self._sizes[left] + self._sizes[right]
            self._merges[right][left] = (rank, merged)
            consumed_ends = (*self._right_ends[right][:-1], (right, rank))
            self._right_ends[merged] = (*consumed_ends, (merged, math.inf))

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return each distinct word's token IDs, packed as little-endian unsigned 32-bit integers."""
        encoded = {}
        last_tokens: list[int] = []
        stack = [(0, edge) for edge in build_trie(sorted(set(words))).values()]
        while stack:
            depth, (label, child) = stack.pop()
            del last_tokens[depth:]
            self._extend(last_tokens, label)
            if isinstance(child, str):
                encoded[child] = self._read_back(last_tokens)
            else:
                depth = len(last_tokens)
                stack += [(depth, edge) for edge in child.values()]
        return encoded

    def _extend(self, last_tokens: list[int], label: str) -> None:
        """Append the last token of each prefix along an edge.

        Each new symbol starts as its own token. It is repeatedly merged with a token on the right
        spine of the preceding token, provided that no earlier merge has consumed that spine token.
        """
        sizes = self._sizes
        merges = self._merges
        right_ends = self._right_ends
        for depth, symbol in enumerate(label, len(last_tokens)):
            token = self._symbols[symbol]
            while (prev_position := depth - sizes[token]) >= 0:
                merges_by_left = merges[token]
                for left, consumed_rank in right_ends[last_tokens[prev_position]]:
                    if (
                        left in merges_by_left
                        and merges_by_left[left][0] < consumed_rank
                    ):
                        token = merges_by_left[left][1]
                        break
                else:
                    break
            last_tokens.append(token)

    def _read_back(self, last_tokens: list[int]) -> bytes:
        ids, position = [], len(last_tokens) - 1
        while position >= 0:
            ids.append(token := last_tokens[position])
            position -= self._sizes[token]
        return pack(f"<{len(ids)}I", *reversed(ids))
