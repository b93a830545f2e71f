"""Static range asymmetric numeral system (rANS) codec with interleaved lanes (Duda 2013; Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % lanes``. All lanes advance in lockstep and share one stream of 32-bit
words. A block is stored as a little-endian *frame*:

    header       magic, CRC-32 of the frequency table, number of symbols, number of lanes, steps per segment
    checkpoints  for each segment: its offset in the stream, the CRC-32 of its symbols, the state of every lane
    stream       the words, in the order in which the decoder consumes them

Each segment can be decoded and verified independently from its checkpoint.
"""

import struct
import zlib

import numpy as np

MAX_LANES = 1024
SEGMENT_STEPS = 512

_MAGIC = b"rANS"
_HEADER = "<4sIQII"
_STATE_LOWER_BOUND = 1 << 32


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to a power of two. Every observed symbol gets a nonzero frequency."""
    counts = counts if counts.any() else np.ones_like(counts)
    n_observed = int(np.count_nonzero(counts))
    total = 1 << max(16, n_observed.bit_length() + 4)
    frequencies = (counts / counts.sum() * (total - n_observed)).astype(np.int64) + (
        counts > 0
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("offset", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))


class RansCodec:
    """Encodes and decodes blocks using a symbol-indexed frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self._bits = len(self._symbol_at).bit_length() - 1
        self._table_checksum = _checksum(frequencies)

    def encode(self, symbols: np.ndarray, segment_steps: int = SEGMENT_STEPS) -> bytes:
        """Encode a block of symbols into a frame."""
        lanes = min(MAX_LANES, 1 + len(symbols) // segment_steps)
        grid = np.pad(symbols, (0, -len(symbols) % lanes), "edge").reshape(-1, lanes)
        segments = [
            grid[start : start + segment_steps]
            for start in range(0, len(grid), segment_steps)
        ]
        checkpoints = np.zeros(len(segments), _checkpoint_dtype(lanes))
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        streams = []
        # rANS is last-in, first-out, so encode in reverse to decode in the original order.
        for segment_idx in reversed(range(len(segments))):
            states, words = self._push(segments[segment_idx], states)
            checkpoints[segment_idx] = (0, _checksum(segments[segment_idx]), states)
            streams.insert(0, words)
        checkpoints["offset"][1:] = np.cumsum([len(words) for words in streams[:-1]])
        header = struct.pack(
            _HEADER, _MAGIC, self._table_checksum, len(symbols), lanes, segment_steps
        )
        return b"".join([header, checkpoints.tobytes(), *streams])

    def decode(
        self, frame: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode symbols ``start:stop``, reading only the segments needed. Raises ``ValueError`` on corrupt data."""
        magic, table_checksum, n_symbols, lanes, segment_steps = struct.unpack_from(
            _HEADER, frame
        )
        if (magic, table_checksum) != (_MAGIC, self._table_checksum):
            raise ValueError("The block was not encoded with this frequency table")
        stop = n_symbols if stop is None else stop
        segment_size = lanes * segment_steps
        body = memoryview(frame)[struct.calcsize(_HEADER) :]
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(lanes), -(-n_symbols // segment_size)
        )
        stream = np.frombuffer(body[checkpoints.nbytes :], "<u4")
        decoded = [np.empty(0, np.int32)]
        for segment_idx in range(start // segment_size, -(-stop // segment_size)):
            offset, checksum, states = checkpoints[segment_idx]
            steps = min(
                segment_steps, -(-n_symbols // lanes) - segment_idx * segment_steps
            )
            decoded.append(self._pop(steps, states, stream[offset:]).ravel())
            if _checksum(decoded[-1]) != checksum:
                raise ValueError(
                    f"Segment {segment_idx} of the block is damaged: wrong checksum"
                )
        return np.concatenate(decoded)[start % segment_size :][: stop - start]

    def _push(
        self, grid: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        frequencies = self._frequencies.take(grid)
        starts = self._starts.take(grid)
        if not frequencies.all():
            raise ValueError("The block holds a symbol that the frequency table lacks")
        low_words = np.empty(grid.shape, "<u4")
        needs_renorm = np.empty(grid.shape, bool)
        for step in reversed(range(len(grid))):
            frequency = frequencies[step]
            low_words[step], needs_renorm[step] = (
                states,
                states >> (64 - self._bits) >= frequency,
            )
            states = states >> needs_renorm[step] * np.uint64(32)
            states += (
                states // frequency * ((1 << self._bits) - frequency) + starts[step]
            )
        return states, np.compress(needs_renorm.ravel(), low_words)

    def _pop(self, steps: int, states: np.ndarray, stream: np.ndarray) -> np.ndarray:
        grid = np.empty((steps, len(states)), np.int32)
        for step in range(steps):
            slots = states & (1 << self._bits) - 1
            grid[step] = symbols = self._symbol_at.take(slots.view(np.int64))
            states = (
                self._frequencies.take(symbols) * (states >> self._bits)
                + slots
                - self._starts.take(symbols)
            )
            (renorm_lanes,) = (states < _STATE_LOWER_BOUND).nonzero()
            if len(renorm_lanes) > len(stream):
                raise ValueError("The block is damaged: its stream ends early")
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | stream[: len(renorm_lanes)]
            )
            stream = stream[len(renorm_lanes) :]
        return grid
