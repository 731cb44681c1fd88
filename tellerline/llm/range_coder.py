"""Block compression of token ids using a range coder with an adaptive context-mixing model.

A block is split into lanes of consecutive ids. Each lane has its own coder, but all lanes share one model and advance
in lockstep, one id per step, so each step takes only a few vectorised operations. The model is reset for every block
and uses only integer arithmetic, so blocks decode independently and identically on every platform.

Block layout (little-endian):

    header    magic, id count, lane count, alphabet size in bytes, CRC-32 of the ids (4 bytes each)
    alphabet  bitmap with one bit per id up to the maximum, set if the id occurs in the block
    sizes     number of code words in each lane (2 bytes each)
    code      code words of all lanes (4 bytes each)
    trailer   CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from tellerline.llm.arrays import lengths_to_offsets
from tellerline.llm.tokens import TOKEN_ID_DTYPE

MAX_TOKEN_ID = (1 << 19) - 1

_MAGIC = b"CMR1"
_HEADER_FORMAT = "<4sIIII"
_LANE_LENGTH = 512
_WORD_BITS = 32
_WEIGHT_BITS = 10
_ORDER_2_SLOTS = 1 << 17
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_REFRESH_STEPS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixingModel:
    """Adaptive probability model for the next symbol in each lane.

    Order 0 uses the symbol frequencies observed so far. Orders 1 and 2 each predict a single symbol, chosen by a
    running majority vote in the context of the previous one or two symbols. The three are mixed linearly, weighted by
    how often each was correct in the same state. The state is the two vote counts and whether the predictions agree.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._share_bits = min(
            max(16, alphabet_size.bit_length() + 2), MAX_TOKEN_ID.bit_length() + 1
        )
        self.bits = self._share_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._outcomes = np.ones((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._votes = np.zeros(alphabet_size + _ORDER_2_SLOTS, np.int32)
        self._slots = np.array([[0], [alphabet_size]]).repeat(num_lanes, axis=1)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `targets`, found by subtracting the two predictions' masses."""
        (order1_pred, order2_pred), (order1_mass, order2_mass) = (
            self._guesses,
            self._masses,
        )
        starts = _lookup_entries(self._starts, self._guesses) * self._base_weights
        starts[0] += order2_mass * (order2_pred < order1_pred)
        starts[1] += order1_mass * (order1_pred <= order2_pred)
        mass_below = np.minimum(np.maximum(targets, starts) - starts, self._masses)
        if self._symbol_of is None:
            self._symbol_of = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._shares
            )
        return _lookup_entries(
            self._symbol_of,
            (targets - mass_below[0] - mass_below[1]) // self._base_weights,
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, out of 2 ** `bits`, and update the model."""
        indices = symbols.astype(np.intp)
        hits = (self._guesses == symbols).astype(np.int32)
        mass_below = self._masses * (self._guesses < symbols)
        hit_mass = self._masses * hits
        starts = (
            _lookup_entries(self._starts, indices) * self._base_weights
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            _lookup_entries(self._shares, indices) * self._base_weights
            + hit_mass[0]
            + hit_mass[1]
        )

        # A hit increments the vote count and a miss decrements it. A miss at zero votes replaces the prediction.
        votes = self._confidences + 2 * hits - 1
        predictions = self._guesses + (votes < 0) * (symbols - self._guesses)
        out_of_range = votes >> _CONFIDENCE_BITS
        self._votes.put(
            self._slots,
            (predictions << _CONFIDENCE_BITS) + votes - out_of_range,
            mode="wrap",
        )
        self._slots[1] = (
            (self._slots[0] * 40503 + indices) & (_ORDER_2_SLOTS - 1)
        ) + len(self._counts)
        self._slots[0] = indices

        self._recent.append((symbols, (self._states * 2 + hits[1]) * 2 + hits[0]))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        votes = _lookup_entries(self._votes, self._slots)
        self._guesses, self._confidences = (
            votes >> _CONFIDENCE_BITS,
            votes & _MAX_CONFIDENCE,
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._states = (
            (self._confidences[0] << _CONFIDENCE_BITS) + self._confidences[1]
        ) * 2 + predictions_agree
        packed = _lookup_entries(self._weights, self._states)
        weights = np.stack((packed >> _WEIGHT_BITS, packed & ((1 << _WEIGHT_BITS) - 1)))
        self._base_weights, self._masses = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << self._share_bits

    def _refresh(self) -> None:
        """Recompute scaled frequencies and mixing weights. Each frequency and the order-0 weight stay at least 1."""
        for counts, pending in zip(
            (self._counts, self._outcomes.ravel()), zip(*self._recent)
        ):
            counts += np.bincount(np.concatenate(pending), minlength=len(counts))
        self._recent.clear()
        remaining_mass = (1 << self._share_bits) - len(self._counts)
        self._shares = (self._counts * remaining_mass // self._counts.sum() + 1).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._shares).astype(np.int32)
        self._symbol_of = None
        _, order1_only, order2_only, both = self._outcomes.T
        order1, order2 = (
            np.array([order1_only, order2_only + both])
            * ((1 << _WEIGHT_BITS) - 1)
            // self._outcomes.sum(1)
        )
        self._weights = (order1 << _WEIGHT_BITS | order2).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Encode token ids as a compressed block. Raises `ValueError` if any id exceeds `MAX_TOKEN_ID`."""
    ids = np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
    if ids.max(initial=0) > MAX_TOKEN_ID:
        raise ValueError(f"Token ids above {MAX_TOKEN_ID} cannot be stored")
    is_used = np.bincount(ids) > 0
    num_lanes = -(-len(ids) // _LANE_LENGTH)
    sections = [np.packbits(is_used)]
    if num_lanes:
        symbols = np.pad(
            (np.cumsum(is_used, dtype=np.int32) - 1).take(ids),
            (0, -len(ids) % num_lanes),
        )
        sections += _encode_lanes(
            np.ascontiguousarray(symbols.reshape(num_lanes, -1).T), int(is_used.sum())
        )
    body = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), num_lanes, len(sections[0]), zlib.crc32(ids)
    ) + b"".join(sections)
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` on a checksum mismatch."""
    body, trailer = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or zlib.crc32(body) != int.from_bytes(
        trailer, "little"
    ):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, num_ids, num_lanes, alphabet_bytes, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    payload = np.frombuffer(body, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    bitmap, sizes, words = np.split(payload, np.cumsum([alphabet_bytes, 2 * num_lanes]))
    ids = alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(TOKEN_ID_DTYPE)
    if num_lanes:
        symbols = _decode_lanes(
            sizes.view("<u2"),
            words.view("<u4"),
            len(alphabet),
            steps=-(-num_ids // num_lanes),
        )
        ids = alphabet.take(symbols.T.ravel()[:num_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


def _lookup_entries(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in bounds, and "wrap" mode is a third faster than the default "raise" mode.
    return table.take(indices, mode="wrap")


def _encode_lanes(steps: np.ndarray, alphabet_size: int) -> list[np.ndarray]:
    """Range-encode all lanes and return the code word count per lane and the code words in lane order."""
    lanes = np.arange(steps.shape[1])
    model = _ContextMixingModel(alphabet_size, len(lanes))
    lows, widths = np.zeros(len(lanes), np.uint64), np.full(
        len(lanes), np.iinfo(np.uint64).max, np.uint64
    )
    carries, emitted_lanes, emitted_words = np.zeros(len(lanes), bool), [], []

    def shift_out(lane_ids: np.ndarray) -> None:
        emitted_lanes.append(lane_ids)
        emitted_words.append(
            (low := lows[lane_ids]) >> _WORD_BITS
            | carries[lane_ids].astype(np.uint64) << _WORD_BITS
        )
        lows[lane_ids], carries[lane_ids] = low << _WORD_BITS, False
        widths[lane_ids] <<= _WORD_BITS

    for symbols in steps:
        units = widths >> model.bits
        starts, sizes = model.advance(symbols)
        lows += (offsets := units * starts)
        carries |= lows < offsets
        widths = units * sizes
        shift_out(np.flatnonzero(widths < 1 << _WORD_BITS))
    shift_out(lanes)
    shift_out(lanes)

    word_lanes = np.concatenate(emitted_lanes).astype(np.min_scalar_type(len(lanes)))
    words = np.concatenate(emitted_words)[np.argsort(word_lanes, kind="stable")]
    # Propagate each carry to the preceding word, which may overflow in turn.
    while len(overflows := np.flatnonzero(words >= 1 << _WORD_BITS)):
        words[overflows] -= np.uint64(1 << _WORD_BITS)
        words[overflows - 1] += np.uint64(1)
    return [np.bincount(word_lanes).astype("<u2"), words.astype("<u4")]


def _decode_lanes(
    lane_sizes: np.ndarray, words: np.ndarray, alphabet_size: int, steps: int
) -> np.ndarray:
    model = _ContextMixingModel(alphabet_size, len(lane_sizes))
    words = words.astype(np.uint64)
    cursors = lengths_to_offsets(lane_sizes)[:-1] + 2
    codes = words[cursors - 2] << _WORD_BITS | words[cursors - 1]
    widths = np.full(len(lane_sizes), np.iinfo(np.uint64).max, np.uint64)
    decoded = np.empty((steps, len(lane_sizes)), np.int32)
    for symbols in decoded:
        units = widths >> model.bits
        symbols[:] = model.symbols_at((codes // units).astype(np.int32))
        starts, interval_sizes = model.advance(symbols)
        codes -= units * starts
        widths = units * interval_sizes
        refill_lanes = np.flatnonzero(widths < 1 << _WORD_BITS)
        codes[refill_lanes] = (
            codes[refill_lanes] << _WORD_BITS | words[cursors[refill_lanes]]
        )
        widths[refill_lanes] <<= _WORD_BITS
        cursors[refill_lanes] += 1
    return decoded
