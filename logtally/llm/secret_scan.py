r"""Find secrets in texts with regular expressions and a trigram index.

From each rule's expression follows which trigrams a match must hold: a Boolean
query.  For every slice of documents the tasks build an index from those trigrams
to the documents that have them, intersect and unite its postings as the query
says, and run the expression on the documents that remain.  A rule without
mandatory trigrams is run on every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logtally.llm.words import LOWER, Texts, slices, text_bytes
from logtally.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Matches are sought from the left without overlap; short ones are dropped afterwards.
    The secret is the group ``secret`` of a match, 0 for all of it.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    secret: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.finditer(self.pattern, text, re.ASCII)
        return [m.span(self.secret) for m in found if m.end(self.group) - m.start(self.group) >= self.least]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: Formats that public services document for their keys.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Read from the beginning of a run of its characters, and only if the other two parts follow;
    # trying each "eyJ" of a long run would take time with the square of its length.
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{13,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})"
        r"[A-Za-z0-9_-]*?(eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})",
        secret=1,
    ),
)

#: A query is a set of alternatives, each a set of trigrams that must all be there.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])
MOST_ALTERNATIVES = 64


def both(a: Query, b: Query) -> Query:
    """Alternatives of ``a`` and ``b`` together; of two that are too many, the stricter one."""
    if len(a) * len(b) > MOST_ALTERNATIVES:
        return max(a, b, key=lambda q: min(map(len, q)))
    return frozenset(x | y for x in a for y in b)


def literals(items) -> Iterator[list[str] | None]:
    """For each item in turn the strings that it can match, or None if there are too many."""
    for kind, value in items:
        if kind is kinds.LITERAL:
            yield [chr(value).lower()]
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            yield sorted({chr(v).lower() for _, v in value})
        else:
            yield None


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of ``pattern`` holds."""

    def query(items) -> Query:
        found, run = ANY, [""]

        def closed() -> Query:
            return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run)

        for (kind, value), strings in zip(items, literals(items)):
            if strings and len(run) * len(strings) <= MOST_ALTERNATIVES:
                run = [a + b for a in run for b in strings]
                continue
            found, run = both(found, closed()), strings or [""]
            if kind is kinds.SUBPATTERN:
                found = both(found, query(value[3]))
            elif kind is kinds.BRANCH:
                found = both(found, frozenset().union(*(query(branch) for branch in value[1])))
            elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0] > 0:
                found = both(found, query(value[2]))
        return both(found, closed())

    found = query(list(parser.parse(pattern)))
    return ANY if frozenset() in found else found


class TrigramIndex:
    """Postings of the given trigrams over a slice of texts."""

    def __init__(self, texts: Texts, trigrams: Sequence[str]):
        data = LOWER[texts.data].astype(np.uint32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        wanted = np.zeros(1 << 24, bool)
        values = {t: int.from_bytes(t.encode(), "big") for t in trigrams}
        wanted[list(values.values())] = True
        places = np.flatnonzero(wanted[codes])
        doc = np.searchsorted(texts.offsets, places, "right") - 1
        inside = places + 2 < texts.offsets[doc + 1]
        codes, doc = codes[places[inside]], doc[inside]
        self.postings = {t: np.unique(doc[codes == value]) for t, value in values.items()}

    def matching(self, query: Query) -> np.ndarray:
        """Numbers of the texts that satisfy a query with trigrams."""
        hits = [reduce(np.intersect1d, (self.postings[t] for t in every)) for every in query]
        return np.unique(np.concatenate(hits))


def listed(spans: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def secrets(docs: DataFrame, added: Sequence[Rule] = SERVICE_RULES) -> DataFrame:
    """Spans of secrets in each text, by the base rules and the ``added`` ones.

    Returns ``doc_id``, the number of spans of each base kind, a checksum of the
    base spans, and all spans as ``kind:start:end`` in characters, by start and
    then by rule.  A null text is empty and an empty one has no spans; repeated
    rows get a row each, and other columns are ignored.
    """
    rules = [*BASE_RULES, *added]
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for every in query for t in every})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            index = TrigramIndex(text_bytes(batch.column("text")), trigrams)
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found: list[list] = [[] for _ in texts]
            for number, (rule, query) in enumerate(zip(rules, queries)):
                for i in range(len(texts)) if query == ANY else index.matching(query):
                    found[i] += [(start, number, rule.kind, end) for start, end in rule.spans(texts[i])]
            base = [[s for s in spans if s[1] < len(BASE_RULES)] for spans in found]
            out = {"doc_id": batch.column("doc_id")}
            for number, rule in enumerate(BASE_RULES):
                out[f"n_{rule.kind}"] = pa.array(
                    [sum(s[1] == number for s in spans) for spans in base], pa.int64()
                )
            out["base_sha256"] = pa.array(hashlib.sha256(listed(s).encode()).hexdigest() for s in base)
            out["spans"] = pa.array([listed(spans) for spans in found], pa.string())
            yield pa.record_batch(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{rule.kind} bigint" for rule in BASE_RULES)
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, {counts}, base_sha256 string, spans string"
    )


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets(read_table(spark, root, "documents"))
