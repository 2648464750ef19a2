"""Restore words obfuscated with leetspeak, spacing or repeated letters.

The text is modelled as the output of a noisy channel. Each run of identical characters in a suspect
span has several candidate decodings, each with a cost for the obfuscation it implies. The candidates
form a lattice, and the Viterbi algorithm finds the path with the lowest combined channel and
character language model cost. Text outside the suspect spans has only one path, so it is copied.
"""

import re
from functools import lru_cache
from itertools import groupby

import numpy as np

from tablewash.llm.arrays import code_points, sizes_to_offsets, find_runs
from tablewash.llm.character_model import (
    BOUNDARY,
    CONTEXTS,
    NGRAM_ORDER,
    SYMBOLS,
    CharacterModel,
    next_context,
    encode_symbols,
)

# Maps each digit or special character to the letters it commonly replaces.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "lt",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters inserted between the letters of a word, and the letters an asterisk can mask.
SEPARATORS = " .-_*/"
MASKABLE_LETTERS = "aeiou"

# Channel costs, in nats. _STRAY_SIGN is the cost of keeping a look-alike inside a word as a literal.
_SUBSTITUTION = 1.0
_INSERTION = 0.5
_REPETITION = 3.0
_MASKING = 3.0
_STRAY_SIGN = 3.0
# Extra cost of removing a gap next to a multi-character token, which is usually a real word boundary.
_SPLIT_COST = 6.0
# Double letters are usually legitimate too: changing a word with no other obfuscation incurs this cost once.
_REPEAT_COST = 3.0
_MIN_SPACED_LETTERS = 3
_MAX_SEPARATOR_CHARS = 3
# Asterisks count as part of a word because they can mask a letter.
_GAP = re.compile(f"([{re.escape(SEPARATORS.replace('*', ''))}]+)")
_TRIPLED = re.compile(r"(.)\1\1")


class Deobfuscator:
    """Deobfuscates batches of texts, caching the decoded spans."""

    def __init__(self, model: CharacterModel) -> None:
        self._model = model
        self._costs = memoryview(model.costs)
        self._decode = lru_cache(maxsize=1 << 16)(self._cheapest_reading)

    def restore(self, texts: list[str]) -> list[str]:
        """Lowercase the texts and replace each suspect span with its most likely decoding."""
        restored = [text.lower() for text in texts]
        joined = "\n".join(restored)
        offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in restored], np.int64)
        )
        spans = _find_suspect_spans(code_points(joined), self._model)
        text_indices = np.searchsorted(offsets, spans[:, 0], "right") - 1
        for text_index, text_spans in groupby(
            zip(text_indices.tolist(), spans.tolist()), key=lambda entry: entry[0]
        ):
            parts, cursor = [], offsets[text_index]
            for _, (start, end) in text_spans:
                parts += joined[cursor:start], self._decode(joined[start:end])
                cursor = end
            restored[text_index] = (
                "".join(parts) + joined[cursor : offsets[text_index + 1] - 1]
            )
        return restored

    def _cheapest_reading(self, span: str) -> str:
        """Decode a span with Viterbi, keeping the best path per context as ``(cost, decoding, backpointer)``."""
        paths = {0: (0.0, "", None)}
        split_positions = _find_split_positions(span)
        position = 0
        for character, run in groupby(span + "\n"):
            next_paths: dict[int, tuple] = {}
            run_length = sum(1 for _ in run)
            for decoding, symbols, channel_cost in _candidate_decodings(
                character, run_length, position in split_positions
            ):
                for context, path in paths.items():
                    cost = path[0] + channel_cost
                    for symbol in symbols:
                        if context or symbol != BOUNDARY:
                            cost += self._costs[context * SYMBOLS + symbol]
                            context = next_context(context, symbol)
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, decoding, path
            paths = next_paths
            position = position + run_length

        if (
            span.isalpha()
            and not _TRIPLED.search(span)
            and self._word_cost(span) <= paths[0][0] + _REPEAT_COST
        ):
            return span
        decodings, path = [], paths[0][2]
        while path:
            _, decoding, path = path
            decodings.append(decoding)
        return "".join(reversed(decodings))

    def _word_cost(self, word: str) -> float:
        cost, context = 0.0, 0
        for symbol in encode_symbols(code_points(word + "\n")).tolist():
            cost += self._costs[context * SYMBOLS + symbol]
            context = next_context(context, symbol)
        return cost


def _find_split_positions(span: str) -> set[int]:
    """Return the start offset of each gap in the span, excluding gaps between two single characters."""
    parts = _GAP.split(span)
    positions = set()
    offset = 0
    for before, gap, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if len(before) > 1 or len(after) > 1:
            positions.add(offset + len(before))
        offset += len(before) + len(gap)
    return positions


@lru_cache(maxsize=1 << 12)
def _candidate_decodings(
    character: str, times: int, is_split: bool
) -> list[tuple[str, list[int], float]]:
    """Return the possible decodings of a run of one character as ``(text, symbols, channel cost)``."""
    candidates = {
        character
        * times: _STRAY_SIGN * min(times, 2) if character in LOOK_ALIKES else 0.0
    }
    letter_costs = (
        {character: 0.0}
        if character.isalpha()
        else dict.fromkeys(LOOK_ALIKES.get(character, ""), _SUBSTITUTION)
    )
    if character == "*":
        letter_costs = dict.fromkeys(MASKABLE_LETTERS, _MASKING)
    for letter, cost in letter_costs.items():
        for copies in range(1, min(times, 2) + 1):
            candidates[letter * copies] = cost + _REPETITION * (copies < times)
    if character in SEPARATORS:
        candidates[""] = _INSERTION + _SPLIT_COST * is_split
    return [
        (text, encode_symbols(code_points(text)).tolist(), cost)
        for text, cost in candidates.items()
    ]


def _find_suspect_spans(codes: np.ndarray, model: CharacterModel) -> np.ndarray:
    """Return the start and end offsets of each potentially obfuscated word, in order.

    Matches words that mix letters with look-alikes, words with a repeated letter, three or more single
    characters with separators between them, and tokens of any length that score better as one word.
    """
    symbols = encode_symbols(codes)
    is_letter = symbols != BOUNDARY
    is_substitute = _is_in_charset(codes, "".join(LOOK_ALIKES) + "*")
    in_word = is_letter | is_substitute & ~_is_in_charset(codes, "!*")
    # Treat "!" and "*" as punctuation at the end of a word.
    in_word[:-1] |= is_substitute[:-1] & in_word[1:]
    starts, ends = find_runs(in_word)
    if not len(starts):
        return np.empty((0, 2), np.int64)

    is_anomalous = in_word & is_substitute
    is_repeat = is_letter & np.append(False, codes[1:] == codes[:-1])
    is_anomalous[1:] |= is_repeat[1:] & is_repeat[:-1]
    is_suspect = np.logical_or.reduceat(is_anomalous, starts) & np.logical_or.reduceat(
        is_letter, starts
    )
    # Skip short words like "too" and "off": collapsing the repeat gives a different word, shorter than any stem.
    is_suspect |= np.logical_or.reduceat(is_repeat, starts) & (ends - starts > 3)

    is_gap = starts[1:] - ends[:-1] <= _MAX_SEPARATOR_CHARS
    is_separator = _is_in_charset(codes, SEPARATORS)
    for offset in range(_MAX_SEPARATOR_CHARS):
        is_gap &= is_separator[np.minimum(ends[:-1] + offset, starts[1:] - 1)]
    savings = _joining_savings(symbols[in_word], ends - starts, is_gap, model)
    should_merge = is_gap & (savings > _INSERTION + _SPLIT_COST)
    is_single_char = ends - starts == 1
    for first, last in zip(
        *find_runs(is_gap & is_single_char[:-1] & is_single_char[1:])
    ):
        if (
            last - first + 1 >= _MIN_SPACED_LETTERS
            and is_letter[starts[first : last + 1]].any()
        ):
            should_merge[first:last] = True
    first_tokens, last_tokens = find_runs(should_merge)
    is_suspect[1:] &= ~should_merge
    is_suspect[first_tokens], ends[first_tokens] = True, ends[last_tokens]
    return np.column_stack([starts[is_suspect], ends[is_suspect]])


def _joining_savings(
    symbols: np.ndarray,
    token_lengths: np.ndarray,
    is_gap: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the maximum reduction in model cost from merging each token with the next.

    ``symbols`` holds the concatenated tokens. Only the three symbols on either side of a gap matter.
    A shorter token may also be merged with its other neighbour, so every possible word start and end
    within that window is evaluated.
    """
    window = NGRAM_ORDER - 1
    symbols = np.pad(symbols, window).astype(np.int32)
    offsets = sizes_to_offsets(token_lengths) + window
    can_split = np.zeros(len(symbols), bool)
    can_merge = np.ones(len(symbols), bool)
    can_split[offsets], can_merge[offsets] = True, np.pad(is_gap, 1)
    can_merge[1:] &= (symbols[1:] != BOUNDARY) & (symbols[:-1] != BOUNDARY)
    can_split |= ~can_merge
    offsets = offsets[1:-1]

    savings = np.zeros(len(offsets), np.float32)
    contexts = np.zeros(len(offsets), np.int32)
    is_active = can_merge[offsets]
    for lookback in range(1, window + 1):
        contexts += symbols[offsets - lookback] * SYMBOLS ** (lookback - 1)
        gaps = np.flatnonzero(
            is_active & (can_split[offsets - lookback] | (lookback == window))
        )
        is_active &= can_merge[offsets - lookback]
        positions, merged_context, split_context = (
            offsets[gaps],
            contexts[gaps] * SYMBOLS,
            0,
        )
        running_savings = model.costs[merged_context + BOUNDARY]
        best_savings = savings[gaps]
        for _ in range(window):
            next_symbols, positions = symbols[positions], positions + 1
            running_savings += (
                model.costs[split_context + next_symbols]
                - model.costs[merged_context + next_symbols]
            )
            merged_context, split_context = (
                (context + next_symbols) % CONTEXTS * SYMBOLS
                for context in (merged_context, split_context)
            )
            end_indices = np.flatnonzero(can_split[positions])
            end_savings = (
                model.costs[split_context[end_indices] + BOUNDARY]
                - model.costs[merged_context[end_indices] + BOUNDARY]
            )
            best_savings[end_indices] = np.maximum(
                best_savings[end_indices], running_savings[end_indices] + end_savings
            )
            running_savings[end_indices[~can_merge[positions[end_indices]]]] = -np.inf
        savings[gaps] = np.maximum(best_savings, running_savings)
    return savings


def _is_in_charset(codes: np.ndarray, charset: str) -> np.ndarray:
    table = np.zeros(ord(max(charset)) + 2, bool)
    table[code_points(charset)] = True
    return table.take(codes, mode="clip")
