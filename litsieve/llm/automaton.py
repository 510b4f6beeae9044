"""Byte-level BPE as a deterministic automaton (Berglund, Martens and van der Merwe, CIAA 2024).

Construction starts from a single state with a self-loop for every byte. Each merge (u, v) is then
applied in order: wherever u can be followed by v, a new transition uv leads to the target of v, and
u is redirected to a copy of its old target without the transition v. The final automaton accepts
exactly the token sequences that BPE produces, so a word is encoded by finding its unique path.

A transition's target depends only on its label. Columns are numbered so that a token and all its
later extensions are contiguous, which lets each state's row of the transition table be stored as a
few ranges of missing transitions.
"""

import json
import os
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Automaton:
    """Lookup tables for a compiled vocabulary. Lists are indexed by token id unless noted."""

    labels: list[bytes]
    # Special token strings and their ids. These are matched before the text is split into words.
    special: dict[str, int]
    target: list[int]
    column: list[int]
    # Indexed by state: sorted bounds of the column ranges with no transition. The start state is 0.
    gaps: list[array]
    # Trie of labels. Each node maps a byte to a child node, and -1 to the longest matching token.
    trie: dict
    # The longest token that is a proper prefix of each token, or -1 if there is none.
    shorter: list[int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Automaton":
        """Compile a `tokenizers` JSON file, by default the 50k vocabulary in $TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        labels = [b""] * (1 + max([*vocab.values(), *special_tokens.values()]))
        for name, token in (vocab | special_tokens).items():
            labels[token] = (
                name.encode()
                if name in special_tokens
                else bytes(map(char_to_byte.get, name))
            )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls.compile(
            labels,
            [(vocab[u], vocab[v], vocab[u + v]) for u, v in pairs],
            special_tokens,
        )

    @classmethod
    def compile(
        cls,
        labels: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        special_tokens: Mapping[str, int],
    ) -> "Automaton":
        """Build the automaton by applying each (left, right, merged) rule in priority order."""
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        _validate_merge_order(byte_tokens, merges)
        column, range_end = _assign_token_columns(len(labels), byte_tokens, merges)
        target, gaps, reachable_tokens = (
            [0] * len(labels),
            [array("I")],
            set(byte_tokens),
        )
        for left, right, merged in merges:
            gaps_after_left = gaps[target[left]]
            if {left, right} <= reachable_tokens and bisect_right(
                gaps_after_left, column[right]
            ) % 2 == 0:
                reachable_tokens.add(merged)
                target[merged] = target[right]
                target[left] = len(gaps)
                gaps.append(
                    _exclude_column_range(
                        gaps_after_left, column[right], range_end[right]
                    )
                )
            range_end[left] = column[merged]

        reachable_states = set(target)
        typecode = "H" if len(labels) < 1 << 16 else "I"
        gaps = [
            array(typecode, row if state in reachable_states else ())
            for state, row in enumerate(gaps)
        ]
        return cls(
            list(labels),
            dict(special_tokens),
            target,
            column,
            gaps,
            *_build_trie(labels, reachable_tokens)
        )

    def walker(self) -> Callable[[bytes], list[int]]:
        """Return a function that encodes a word as token ids by traversing the automaton.

        It tries the longest match first and backtracks at dead ends. Every prefix of a word has a
        unique path, so no position is reached twice and the run time is linear in the word length.
        """
        target = self.target
        column = self.column
        trie = self.trie
        longest_prefix = self.shorter
        gaps_after_token = [self.gaps[state] for state in target]
        token_lengths = [len(label) for label in self.labels]
        start_gaps = self.gaps[0]
        max_token_length = max(token_lengths)

        def encode_word(word: bytes) -> list[int]:
            tokens = []
            state_gaps = start_gaps
            pos = 0
            end = len(word)
            while pos < end:
                node = trie
                for byte in word[pos : pos + max_token_length]:
                    if byte not in node:
                        break
                    node = node[byte]
                token = node[-1]
                while bisect_right(state_gaps, column[token]) & 1:
                    token = longest_prefix[token]
                    while token < 0:
                        token = tokens.pop()
                        pos -= token_lengths[token]
                        state_gaps = (
                            gaps_after_token[tokens[-1]] if tokens else start_gaps
                        )
                        token = longest_prefix[token]
                tokens.append(token)
                pos += token_lengths[token]
                state_gaps = gaps_after_token[token]
            return tokens

        return encode_word


def _assign_token_columns(
    vocab_size: int, byte_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's column and the end of the column range covering its right extensions.

    Later merges get lower columns, so a token's pending extensions always directly follow it.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    column = [0] * vocab_size
    free_end = [0] * vocab_size
    n_allocated = 0
    for token in byte_tokens:
        column[token] = n_allocated
        free_end[token] = n_allocated = n_allocated + subtree_sizes[token]
    for left, _, merged in merges:
        free_end[merged] = free_end[left]
        column[merged] = free_end[left] = free_end[left] - subtree_sizes[merged]
    return column, [start + size for start, size in zip(column, subtree_sizes)]


def _exclude_column_range(bounds: array, start: int, end: int) -> array:
    """Return a copy of a state's gap bounds that also excludes the columns [start, end)."""
    low = bisect_left(bounds, start)
    high = bisect_right(bounds, end)
    new_bounds = [start] * (low % 2 == 0) + [end] * (high % 2 == 0)
    return bounds[:low] + array("I", new_bounds) + bounds[high:]


def _build_trie(
    labels: Sequence[bytes], reachable_tokens: set[int]
) -> tuple[dict, list[int]]:
    trie = {-1: -1}
    longest_prefix = [-1] * len(labels)
    for token in sorted(reachable_tokens, key=labels.__getitem__):
        node = trie
        for byte in labels[token]:
            node = node.setdefault(byte, {-1: node[-1]})
        longest_prefix[token], node[-1] = node[-1], token
    return trie, longest_prefix


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes appear as is, others from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    nonprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(nonprintable)
    }


def _validate_merge_order(
    byte_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> None:
    if len(byte_tokens) != 256:
        raise ValueError("the vocabulary must have one token for each byte")
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must join two earlier tokens into a new one")
        known_tokens.add(merged)


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE without a normalizer can be compiled"
        )
