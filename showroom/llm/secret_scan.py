"""Finding and masking secrets in texts.

All rules are compiled into one automaton, so each text is read once, byte by
byte, however many rules there are. Where a match can end, a small automaton
of that rule reads backwards to the leftmost start. Matches of one kind never
overlap; those of different kinds may. A match counts only if its secret part
is long enough; shorter ones still use up their text. A private key is found by
its first line and reaches as far as its header fields and encoded lines go, and
over its last line if that follows; other text in between isn't part of a key.

Cases: a null or empty text has no spans; repeated rows are scanned alike; an
empty table gives an empty result; the other columns pass through
``mask_secrets`` and are ignored by ``find_secrets``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from showroom.llm.automaton import compile_rules
from showroom.llm.common import worker_cache

# Kind, expression, letters in either case, least length of the last group (or whole match).
RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 12),
    ("access", r"AKIA[A-Z0-9]+", False, 18),
    ("hex", r"[0-9a-f]+", False, 16),
    ("private_key", r"-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY-----", False, 0),
    ("repository", r"gh[oprsu]_[A-Za-z0-9]+", False, 40),
    ("chat", r"xox[abprs]-[A-Za-z0-9-]+", False, 20),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", False, 40),
]
BASE_KINDS = 3
_BREAK = r"""(?:[\s"'>|#*,+]|\\[nr])"""  # between the lines of a key, also of one quoted in code
# What belongs to a match of a kind besides the match itself.
RESTS = {"private_key": rf"""(?:{_BREAK}*+(?:Proc-Type|DEK-Info):\x20?[^\s\\]+)*+
    (?:(?:{_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)++(?:{_BREAK}++[A-Za-z0-9+/=]++(?=[\r\n\\"']|\Z|{_BREAK}++-----END))?)?
    (?:{_BREAK}*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----)?"""}


def _least(expression: str, least: int) -> str:
    """Runs of one class need their least length to count, so the automaton
    asks for it at once instead of stopping at every letter."""
    return expression.removesuffix("+") + f"{{{least},}}" if re.fullmatch(r"\[[^]]+\]\+", expression) else expression


class Scanner:
    def __init__(self, rules=RULES):
        self.rules = rules
        self.automaton, self.back = compile_rules([(_least(e, n), any_case) for _, e, any_case, n in rules])
        self.exact = [re.compile(e.encode(), re.IGNORECASE if any_case else 0) for _, e, any_case, _ in rules]
        self.rests = [re.compile(RESTS.get(kind, "").encode(), re.DOTALL | re.VERBOSE) for kind, *_ in rules]

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """``(rule, end)`` wherever a match cannot be continued, in order."""
        automaton = self.automaton
        table, accepting, state = automaton.table, automaton.accepting, automaton.start
        found, open_tags, i = [], 0, 0
        for i, kind in enumerate(data.translate(automaton.classes)):
            state = table[state + kind]
            if state >= accepting or open_tags:
                tags = automaton.tags.get(state, 0)
                closed = open_tags & ~tags
                if closed:
                    found += [(rule, i) for rule in range(len(self.rules)) if closed >> rule & 1]
                open_tags = tags
        return found + [(rule, i + 1) for rule in range(len(self.rules)) if open_tags >> rule & 1]

    def _start(self, rule: int, data: bytes, least: int, end: int) -> int | None:
        """The leftmost start, not before ``least``, of a match ending at ``end``."""
        automaton, start = self.back[rule], None
        state = automaton.start
        for at in range(end - 1, least - 1, -1):
            state = automaton.table[state + automaton.classes[data[at]]]
            if state == automaton.dead:
                break
            if state >= automaton.accepting:
                start = at
        return start

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, rule, end)`` in code points, by start and rule."""
        data = text.encode()
        used, found = [0] * len(self.rules), []
        for rule, end in self.ends(data):
            start = self._start(rule, data, used[rule], end)
            if start is None:
                continue
            match = self.exact[rule].fullmatch(data, start, end)
            end = used[rule] = self.rests[rule].match(data, end).end()
            if len(match.group(match.lastindex or 0)) >= self.rules[rule][3]:
                found.append((start, rule, end))
        if found and not text.isascii():
            found = [(len(data[:a].decode()), rule, len(data[:b].decode())) for a, rule, b in found]
        return sorted(found)


def scanner() -> Scanner:
    return worker_cache("secret-scanner", Scanner)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` with spans ``[(kind, start, end), ...]`` in code
    points, end exclusive, by start and then in the order of the rules."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": find.rules[rule][0], "start": a, "end": b} for a, rule, b in find.spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "spans": pa.array(spans, kind)})

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def mask(text: str, spans: list[tuple[int, int, int]], names: list[str]) -> str:
    """The text with each run of overlapping spans replaced by its first kind in brackets."""
    parts, at = [], 0
    for start, rule, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{names[rule]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns with the secrets in ``text`` masked."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner()
        names = [rule[0] for rule in find.rules]
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [text and mask(text, find.spans(text), names) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(clean, documents.schema)
