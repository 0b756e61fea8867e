"""Incremental UTF-8 decoding for byte streams split at arbitrary boundaries."""

# A state lists the valid range of each byte still needed to complete the current character.
State = tuple[range, ...]

_INITIAL_STATE: State = ()
_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed sequences from RFC 3629, mapping each range of lead bytes to the next state.
_SEQUENCES: dict[range, State] = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_STATE_BY_LEAD_BYTE = {
    lead: state for leads, state in _SEQUENCES.items() for lead in leads
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, replacing malformed input with U+FFFD."""

    def __init__(self) -> None:
        self._state = _INITIAL_STATE
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by `data`, buffering any incomplete trailing sequence."""
        buffer = self._unfinished + data
        # UTF-8 is self-synchronising, so the state depends only on the last few bytes.
        if len(data) > _MAX_PENDING_BYTES:
            self._state = _INITIAL_STATE
        for byte in data[-_MAX_PENDING_BYTES:]:
            self._step(byte)
        return buffer[: len(buffer) - len(self._unfinished)].decode(errors="replace")

    def close(self) -> str:
        """Reset the decoder. Return U+FFFD if input ended mid-character, else an empty string."""
        remainder = self._unfinished.decode(errors="replace")
        self._state, self._unfinished = _INITIAL_STATE, b""
        return remainder

    def _step(self, byte: int) -> None:
        if self._state and byte in self._state[0]:
            self._state, sequence = self._state[1:], self._unfinished + bytes([byte])
        else:
            self._state, sequence = _STATE_BY_LEAD_BYTE.get(
                byte, _INITIAL_STATE
            ), bytes([byte])
        self._unfinished = sequence if self._state else b""
