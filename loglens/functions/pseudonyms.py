"""Keyed pseudonyms that keep the format of hosts, network addresses and user ids in log lines.

Every mapping is one-to-one, so different originals never share a pseudonym, and no value is mapped to
itself. Who lacks the key can neither recompute nor undo it.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

# Four groups of one to three digits that are no part of a longer dotted number, or "u" and digits as a word of their own.
ADDRESS_OR_USER = re.compile(
    r"(?<![0-9])(?<![0-9]\.)([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9])(?!\.[0-9])|(?<![0-9A-Za-z_])u([0-9]+)(?![0-9A-Za-z_])"
)
ROUNDS = 8
# One to three digits, leading zeros told apart: "7", "07" and "007" are different texts.
GROUPS = 10 + 100 + 1000
USER_DIGITS = 18


class Pseudonyms:
    """Pseudonyms under one secret ``key``."""

    def __init__(self, key: bytes):
        self._key = hashlib.sha256(key).digest()
        self._token = lru_cache(maxsize=1 << 16)(self._new_token)
        self.host = lru_cache(maxsize=1 << 16)(self._new_host)

    def _moved(self, kind: str, value: int, half: int) -> int:
        """Another number below ``half * half``: a Feistel permutation, one step on, and the permutation undone."""

        def term(turn: int, part: int) -> int:
            text = f"{kind}/{half:x}/{turn}/{part:x}".encode()
            return int.from_bytes(hashlib.shake_256(self._key + text).digest(half.bit_length() // 8 + 9), "big") % half

        left, right = divmod(value, half)
        for turn in range(ROUNDS):
            left, right = right, (left + term(turn, right)) % half
        left, right = divmod((left * half + right + 1) % (half * half), half)
        for turn in reversed(range(ROUNDS)):
            left, right = (right - term(turn, left)) % half, left
        return left * half + right

    def _sealed(self, kind: str, text: str) -> bytes:
        """A text of any length as at least 16 other bytes."""
        data = text.encode() + b"\x01"
        data += bytes(max(16 - len(data), len(data) % 2))
        return self._moved(kind, int.from_bytes(data, "big"), 256 ** (len(data) // 2)).to_bytes(len(data), "big")

    def _new_host(self, host: str) -> str:
        return "host-" + self._sealed("host", host).hex()

    def _user(self, digits: str) -> str:
        if len(digits) < USER_DIGITS:
            return f"{self._moved('user', int('1' + digits), 10 ** (USER_DIGITS // 2)):0{USER_DIGITS}d}"
        return "".join(f"{byte:03d}" for byte in self._sealed("user", digits))

    def _address(self, address: str) -> str:
        value = 0
        for group in address.split("."):
            value = value * GROUPS + int(group) + (0, 10, 110)[len(group) - 1]
        value, groups = self._moved("address", value, GROUPS**2), []
        for _ in range(4):
            value, group = divmod(value, GROUPS)
            groups.append(f"{group}" if group < 10 else f"{group - 10:02d}" if group < 110 else f"{group - 110:03d}")
        return ".".join(reversed(groups))

    def _new_token(self, address: str | None, user: str | None) -> str:
        return self._address(address) if address else "u" + self._user(user)

    def line(self, value: str) -> str:
        """``value`` with every network address and user id replaced; all other characters stay."""
        return ADDRESS_OR_USER.sub(lambda found: self._token(*found.groups()), value)
