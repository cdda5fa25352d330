"""Tokenise batches of texts into words, lines and n-grams, represented as offsets and hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from voucherflow.llm.arrays import lengths_to_offsets, chain, concat_ranges

# Spark regex that matches one word.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# Sentinel hashes for the start-of-text and end-of-text tokens.
START, END = 1, 2

_LONGEST_SHORT_SPAN = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)


class Words:
    """A batch of texts tokenised into words.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a line feed. ``text_bounds`` holds
    the byte offsets of the texts, and ``starts`` and ``ends`` those of the words. ``bounds`` holds
    each text's offset into the word arrays. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = True, separators: bytes = WHITE_SPACE
    ):
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = (pc.ascii_lower(texts) if lower else texts).buffers()
        self.text_bounds = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(
            np.int64
        )
        self.data = data.to_pybytes()[: self.text_bounds[-1]]
        edges = np.flatnonzero(np.diff(self.is_any_of(separators), prepend=True))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def is_any_of(self, values: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that occur in ``values``."""
        if values == WHITE_SPACE:
            codes = np.frombuffer(self.data, np.uint8)
            return (codes - 9 < 5) | (codes == 32)
        return np.frombuffer(
            self.data.translate(bytes(b in values for b in range(256))), bool
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """The byte offsets that split ``data`` after each line feed."""
        return np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.data, np.uint8) == 10) + 1]
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash spans of ``data``: short ones vectorised in 8-byte chunks, long ones one by one."""
        lengths = ends - starts
        hashes = chain(
            lengths,
            self._eight_bytes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"),
        )
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONGEST_SHORT_SPAN, 8):
            remaining = lengths[pending_idx] - offset
            chunk = (
                self._eight_bytes[starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_idx] = chain(hashes[pending_idx], chunk)
            pending_idx = pending_idx[remaining > 8]
        spans = zip(starts[pending_idx].tolist(), ends[pending_idx].tolist())
        digests = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        ]
        hashes[pending_idx] = np.array(digests, np.uint64).view(np.int64)
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their per-text offsets.

        A text with fewer words produces a single shingle, or none if it has no words.
        """
        n_words = np.diff(self.bounds)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        start_idx = concat_ranges(self.bounds[:-1], n_shingles)
        widths = np.repeat(np.minimum(n_words, width), n_shingles)
        shingle_hashes = self.hashes[start_idx]
        for offset in range(1, width):
            extended = chain(
                shingle_hashes, self.hashes.take(start_idx + offset, mode="clip")
            )
            shingle_hashes = np.where(offset < widths, extended, shingle_hashes)
        return shingle_hashes, lengths_to_offsets(n_shingles)

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        """A strided view of the little-endian int64 starting at each byte offset."""
        return np.ndarray(len(self.data), "<i8", self.data + bytes(8), strides=(1,))


class NGrams:
    """Hashed language model n-grams for a batch, covering each text's words and one end token.

    ``grams[k]`` hashes each token with its ``k`` preceding tokens, and ``histories[k]`` hashes only
    that context. Texts are left-padded with start tokens. ``bounds`` holds the per-text offsets
    into both.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words(texts)
        self.tokens = tokens = np.insert(words.hashes, words.bounds[1:], END)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.grams, self.histories = [], []
        history = np.zeros_like(tokens)
        for start_context in start_context_hashes(order):
            history[self.bounds[:-1]] = start_context
            self.histories.append(history)
            self.grams.append(chain(history, tokens))
            history = np.roll(self.grams[-1], 1)


def start_context_hashes(order: int) -> list[int]:
    """Return the context hashes for a text's first token: 0 to ``order - 1`` start tokens."""
    histories = [0]
    while len(histories) < order:
        histories.append(chain(np.array(histories[-1:], np.int64), START).item())
    return histories
