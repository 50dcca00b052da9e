"""Tracks the parts (subdirectories) of a streaming table. All metadata is encoded in their names."""

import re
import time
import uuid
import zlib
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from footfall.sinks.folder import CommitDirectory

PART = "part"

# Tags for parts that do not correspond to a single micro-batch.
INITIAL = "opening"
COMPACTED = "fold"

# Tiered compaction intervals for keyed tables, in number of writes. Each row is rewritten at most three times.
FOLD_SPANS = (4096, 256, 16)

# Seconds to retain a superseded part, so that in-flight queries can finish reading it.
READER_GRACE = 30 * 60


class Part(NamedTuple):
    """A subdirectory that holds the writes numbered `first` to `last`. Names sort from oldest to newest."""

    last: int
    first: int
    attempt: str
    tag: str

    @classmethod
    def parse(cls, name: str) -> Self:
        last, first, attempt, tag = name.removeprefix(f"{PART}=").split("_", 3)
        return cls(int(last), int(first), attempt, tag)

    @property
    def name(self) -> str:
        return f"{PART}={self.last:012d}_{self.first:012d}_{self.attempt}_{self.tag}"


class PartDirectory:
    """Manages the committed parts in a table directory."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folder = CommitDirectory(spark, path)
        self._schema = schema
        self._schema_mark = f"{zlib.crc32(schema.encode()):08x}"
        self._own: set[Part] = set()
        self._superseded_at: dict[Part, float] = {}

    def location(self, part: Part) -> str:
        return f"{self.folder.path}/{part.name}"

    def all(self) -> list[Part]:
        names = self.folder.committed()
        if not all(
            re.match(rf"{PART}=\d+_\d+_{self._schema_mark}", name) for name in names
        ):
            raise ValueError(
                f"{self.folder.path} holds a table with another schema than {self._schema}."
            )
        return [Part.parse(name) for name in names]

    def live(self, without: str | None = None) -> list[Part]:
        """List the parts that have not been superseded, oldest first, ignoring the one tagged `without`."""
        return _get_active_parts([part for part in self.all() if part.tag != without])

    def superseded(self) -> list[Part]:
        parts = self.all()
        return sorted(set(parts) - set(_get_active_parts(parts)))

    def find(self, tag: str) -> Part | None:
        return next((part for part in self.all() if part.tag == tag), None)

    def new(self, first: int, last: int, tag: str) -> Part:
        """Return a part named with the schema fingerprint and a unique ID, isolating it from failed attempts."""
        if not re.fullmatch(r"[\w-]+", tag, re.ASCII):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        return Part(last, first, self._schema_mark + uuid.uuid4().hex[:8], tag)

    def next(self, tag: str, replaces_all: bool = False) -> Part:
        """Return a new part for the next write."""
        sequence_number = max((part.last for part in self.all()), default=-1) + 1
        return self.new(0 if replaces_all else sequence_number, sequence_number, tag)

    def due_for_folding(self, before: Part) -> list[Part]:
        """List the parts to compact before writing a new one. Skips the initial load, which may be very large."""
        for span in FOLD_SPANS:
            if before.first and before.first % span == 0:
                return [
                    part
                    for part in self.live()
                    if part.first >= before.first - span and part.tag != INITIAL
                ]
        return []

    def commit(self, part: Part) -> None:
        self.folder.commit(part.name)
        self._own.add(part)

    def remove_own_superseded(self) -> None:
        """Delete parts committed by this instance that have been superseded for over `READER_GRACE` seconds."""
        now = time.monotonic()
        for part in self._own.intersection(self.superseded()):
            if now - self._superseded_at.setdefault(part, now) > READER_GRACE:
                self.folder.remove(part.name)
                self._own.remove(part)
                del self._superseded_at[part]


def _get_active_parts(parts: list[Part]) -> list[Part]:
    active_parts: list[Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not active_parts or part.first > active_parts[-1].last:
            active_parts.append(part)
    return active_parts
