"""Find secrets in texts by known formats and by the names that literals are assigned to.

Three formats are matched everywhere: values after words like ``password``, access key ids, and long
hexadecimal runs. Texts with ``:`` or ``=`` are also read as source code or configuration: each name is
paired with its literals, names that stand for earlier constants are followed back to them, and a literal that
reaches a sensitive name is a secret if it looks random enough. Literals may hold spaces, be triple-quoted,
start on a later line than their name, and be joined over lines in any number. An indented block after ``name: |`` is one literal.

Defined cases: null and empty texts hold no secrets. Positions count code points. Spans may overlap when
formats do; masking joins them. Other columns pass through, except those named like a result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import size_batches

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "literal")

# A name is tried from its first character only, so that long runs of letters are read once.
TARGET = re.compile(r"""(?<![\w.-])[\d.-]*+([A-Za-z_][\w.-]*+)["'\]]{0,2}+\s*+(?::=|=>|[:=](?![=/]))""", re.ASCII)
BLOCK = re.compile(r"[ \t]*[|>][+-]?[1-9]?[+-]?[ \t]*(?:#[^\n]*)?\r?\n")
PART = re.compile(r"""[bfru]{0,2}(?:\"""([^"\\]*+(?:(?:\\[\s\S]|"(?!""))[^"\\]*+)*+)\"""|\'''([^'\\]*+(?:(?:\\[\s\S]|'(?!''))[^'\\]*+)*+)\'''
                        |"([^"\\\n]*+(?:\\(?:\r\n|[\s\S])[^"\\\n]*+)*+)"|'([^'\\\n]*+(?:\\(?:\r\n|[\s\S])[^'\\\n]*+)*+)'
                        |"([^"\n]*)"|'([^'\n]*)')
                   |\$?\{?([A-Za-z_][\w.]*)\}?(?![\w"'(/@:+=-])|([\w.+/=@%!\#$^&*~-]+)""", re.ASCII | re.VERBOSE)
NAME, BARE = 7, 8
GAP = re.compile(r"(?:\s|\\(?=\r?\n)|\()*+")
COMMENT = re.compile(r"(?:#|//)[ \t][^\n]*")
PLUS = re.compile(r"\+|\.\.")
QUOTE = re.compile(r"""[bfru]{0,2}["']""")
BLANKS = re.compile(r"[ \t]*")
DIGIT = re.compile(r"\d")
KEY = re.compile(r"[ \t]*[:=]")
LINE_END = re.compile(r"[ \t]*(?:\r?\n|\Z)")
VALUE_END = re.compile(r"[ \t]*(?:[+;,)]|\.\.|(?:#|//)[ \t]|\r?\n|\Z)")
SENSITIVE = re.compile(r"passw|pwd|secret|token|api[_.-]?key|access[_.-]?key|private[_.-]?key|credential|auth[_.-]?key",
                       re.IGNORECASE)


class Secret(NamedTuple):
    start: int
    kind: str
    end: int
    value_start: int


class Value(NamedTuple):
    """What a name is assigned: one literal's span, or values joined."""

    span: tuple[int, int] | None
    parts: tuple[Value, ...]
    characters: Counter | None  # None once they are random enough; more characters can't change that


def randomness(characters: Counter) -> float:
    """Bits of entropy in a value's characters, taken as independent draws."""
    n = characters.total()
    return -sum(c * math.log2(c / n) for c in characters.values())


def _unless_random(characters: Counter) -> Counter | None:
    if characters.total() >= 8 and randomness(characters) >= 20:
        return None
    # One other character among 2**20 equal ones makes 20 bits, so higher counts tell nothing more.
    return Counter({c: min(n, 1 << 20) for c, n in characters.items()})


def _literal(text: str, start: int, end: int) -> Value:
    size = 64
    while (characters := _unless_random(Counter(text[start:min(end, start + size)]))) is not None and start + size < end:
        size *= 2
    return Value((start, end), (), characters)


def _joined(left: Value | None, right: Value | None) -> Value | None:
    if left is None or right is None:
        return left or right
    weak = left.characters is not None and right.characters is not None
    return Value(None, (left, right), _unless_random(left.characters + right.characters) if weak else None)


class _Values:
    """Reads the values in a text. Each part is read once, however many assignments it belongs to."""

    def __init__(self, text: str):
        self.text = text
        self.constants: dict[str, Value] = {}
        self.read: dict[int, Value | None] = {}
        self.comments = {m.start(): m.end() for m in COMMENT.finditer(text)}

    def _after_gap(self, at: int) -> int:
        """The next position that is not blank, a comment, a continued line's end or an opening bracket."""
        passed = []
        while (at := GAP.match(self.text, at).end()) in self.comments:
            passed.append(at)
            at = self.comments[at]
        self.comments.update(dict.fromkeys(passed, at))
        return at

    def _part(self, begin: int, at: int) -> tuple[Value | None, int, bool] | None:
        """The part at ``at`` after the gap from ``begin``, its end, and whether it is quoted."""
        text, part = self.text, PART.match(self.text, at)
        if not part:
            return None
        kind, end, word = part.lastindex, part.end(), part[part.lastindex]
        apart = BLANKS.match(text, begin).end() < at  # on a later line or in brackets, where other things may stand
        if kind < NAME:
            if apart and KEY.match(text, end) or " " in word and text[end:end + 1].isalnum():
                return None  # the next entry's key, or text between two apostrophes
        elif kind == NAME and (not apart or word in self.constants or not (DIGIT.search(word) and LINE_END.match(text, end))):
            return (self.constants.get(word), end, False) if not apart or VALUE_END.match(text, end) else None
        elif apart and ("=" in word.rstrip("=") or not LINE_END.match(text, end)):
            return None  # the next entry, or prose
        return _literal(text, *part.span(kind)), end, kind < NAME

    def _joined_part(self, end: int, quoted: bool, target: int, bracket: bool) -> tuple[int, int] | None:
        """Where the gap before the next part of the value starts and ends, if there is one."""
        text, at = self.text, self._after_gap(end)
        if plus := PLUS.match(text, at):
            return plus.end(), self._after_gap(plus.end())
        if not quoted or not QUOTE.match(text, at):
            return None
        # Literals side by side are one value. On a later line that takes a bracket, a backslash or a deeper indent.
        before, later, indent = text[end:at].rpartition("\n")
        if later and not bracket and "\\" not in before:
            line = text.rfind("\n", 0, target) + 1
            if len(indent) <= BLANKS.match(text, line).end() - line:
                return None
        return end, at

    def _block(self, target: int, begin: int) -> Value | None:
        """The lines from ``begin`` that are indented deeper than the line of ``target``."""
        text, line = self.text, self.text.rfind("\n", 0, target) + 1
        indent, first, end = BLANKS.match(text, line).end() - line, None, begin
        while begin < len(text):
            at, after = BLANKS.match(text, begin).end(), text.find("\n", begin) + 1 or len(text) + 1
            if not text.startswith(("\n", "\r\n"), at) and at < len(text):
                if at - begin <= indent:
                    break
                first, end = at if first is None else first, after - 1
            begin = after
        return None if first is None else _literal(text, first, end - text.endswith("\r", first, end))

    def assign(self, target: re.Match) -> Value | None:
        """The value after ``target``; its name stands for it from here on."""
        begin, chain, value = target.end(), [], None
        if block := BLOCK.match(self.text, begin):
            value = self._block(target.start(), block.end())
            if value is not None:
                self.constants[target[1]] = value
            return value
        at = self._after_gap(begin)
        bracket = self.text.find("(", begin, at) >= 0
        while at not in self.read:
            part = self._part(begin, at)
            if part is None:
                break
            chain.append((at, part[0]))
            following = self._joined_part(part[1], part[2], target.start(), bracket)
            if following is None:
                break
            begin, at = following
        else:
            value = self.read[at]
        for at, part in reversed(chain):
            value = self.read[at] = _joined(part, value)
        if value is not None:
            self.constants[target[1]] = value
        return value


def assigned_literals(text: str) -> Iterator[Secret]:
    """Literals that reach a sensitive name, directly, joined with others, or through constants."""
    if not SENSITIVE.search(text):
        return
    values, told = _Values(text), set()
    for target in TARGET.finditer(text):
        value = values.assign(target)
        if value is None or value.characters is not None or not SENSITIVE.search(target[1]):
            continue
        left = [value]
        while left:
            value = left.pop()
            if id(value) not in told:
                told.add(id(value))
                left += value.parts
                if value.span:
                    yield Secret(value.span[0], "literal", value.span[1], value.span[0])


def find_secrets(text: str) -> list[Secret]:
    """All secrets of a text by start, then kind."""
    found = [Secret(m.start(), "assign", m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    found += [Secret(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Secret(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += set(assigned_literals(text))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """The text with each secret value replaced."""
    parts, at = [], 0
    for start, end in sorted((s.value_start, s.end) for s in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def _written(secrets: list[Secret]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in secrets)


def scan_texts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Add ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` of the three formats' spans, and ``spans`` of all."""
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    kept = [c for c in texts.columns if c.lower() not in names]
    rows = texts.select(*(F.col(f"`{c}`") for c in kept), F.col(column).cast("string").alias("_scanned"))
    size_batches(texts.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            base = [[s for s in each if s.kind != "literal"] for each in found]
            counts = [pa.array([sum(s.kind == k for s in each) for each in base], pa.int64()) for k in KINDS[:3]]
            digests = pa.array([hashlib.sha256(_written(each).encode()).hexdigest() for each in base], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *counts, digests, pa.array(list(map(_written, found)), pa.string())], [*kept, *names])

    schema = rows.drop("_scanned").schema
    for name in names[:3]:
        schema = schema.add(name, "long")
    return rows.mapInArrow(scan, schema.add("base_sha256", "string").add("spans", "string"))


def mask_texts(texts: DataFrame, column: str = "text") -> DataFrame:
    """The same rows and columns with secrets in ``column`` masked; null stays null."""
    index = texts.columns.index(column)
    size_batches(texts.sparkSession)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = pa.array([None if t is None else mask_secrets(t) for t in batch.column(index).to_pylist()], pa.string())
            columns = batch.columns
            columns[index] = masked
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return texts.mapInArrow(mask, texts.schema)
