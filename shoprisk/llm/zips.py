"""Finding members of ZIP files by range reads, without unpacking anything."""

from __future__ import annotations

import struct
from dataclasses import dataclass

_END, _END64, _PLACE64 = struct.Struct("<4s4H2LH"), struct.Struct("<4sQ2H2L4Q"), struct.Struct("<4sLQL")
_ENTRY, _LOCAL = struct.Struct("<4s6H3L5H2L"), struct.Struct("<4s5H3L2H")
_LONGEST_COMMENT = 0xFFFF
_IN_EXTRA = 0xFFFFFFFF  # stands for a number that is in the 64-bit extra field


@dataclass(frozen=True)
class Member:
    """A file in a ZIP file: ``method`` 0 is stored as it is; ``header`` is its local header's place."""

    name: str
    method: int
    size: int
    header: int

    def begin(self, file) -> int:
        """Where the member's bytes begin in the ZIP file."""
        *_, name, extra = _LOCAL.unpack(read_range(file, self.header, _LOCAL.size))
        return self.header + _LOCAL.size + name + extra


def read_range(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def members(file) -> list[Member]:
    """All members listed in the central directory of an open ZIP file, also a 64-bit one."""
    size = file.size()
    tail_at = max(0, size - _END.size - _LONGEST_COMMENT)
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    *_, length, at, _ = _END.unpack_from(tail, end)
    if end >= _PLACE64.size and tail[end - _PLACE64.size:].startswith(b"PK\6\7"):
        _, _, place, _ = _PLACE64.unpack_from(tail, end - _PLACE64.size)
        *_, length, at = _END64.unpack(read_range(file, place, _END64.size))
    directory, found, next_ = read_range(file, at, length), [], 0
    while next_ < len(directory):
        entry = _ENTRY.unpack_from(directory, next_)
        flags, method, packed, full, header = entry[3], entry[4], entry[8], entry[9], entry[16]
        name_length, extra_length, comment_length = entry[10:13]
        name_at = next_ + _ENTRY.size
        name = directory[name_at:name_at + name_length].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[name_at + name_length:name_at + name_length + extra_length]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<2H", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full, packed, header = (next(wide) if x == _IN_EXTRA else x for x in (full, packed, header))
            extra = extra[4 + length:]
        found.append(Member(name, method, packed, header))
        next_ = name_at + name_length + extra_length + comment_length
    return found
