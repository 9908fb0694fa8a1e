"""Find personal data: fixed patterns, and boosted trees over a wider net of candidates.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual form.  Generous generators propose more spans, which may
overlap: numbers without the plus or with other separators, addresses written
with "at" and "dot".  Boosted trees judge each candidate by its format and
by the text around it.  They learn from the corpus: what the patterns find,
also rewritten in looser forms, against candidates that break a rule of their
kind.  A threshold per kind is set on the candidates of all texts kept out of
training, so that hardly any false one passes; candidates above it are added to the patterns'.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.boosting import BoostedTrees, fit_trees
from shelfwise.llm.common import map_rows, store

KINDS = ("email", "ip", "card", "phone")
#: Texts to learn from for each kind, and as many again with look-alikes.
SAMPLE_TEXTS = 600
#: Probabilities are counted in steps of a thousandth.
STEPS = 1000
PRECISION = 0.995
LEAST_EXAMPLES = 40
#: The least probability for a kind that is too rare to set a threshold on.
STRICT = 0.99
CONTEXT = 40
#: Of a card number, the longest kind.
MOST_DIGITS = 19
Span = tuple[str, int, int]

_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting inside a run of digits cannot succeed where its start fails.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Neighbouring groups of digits: one number, or several in a row.
_NUMBERS = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9]+(?:[ ().,/_-]{1,3}[0-9]+)*(?![0-9A-Za-z])")
_GROUP = re.compile(r"[+(]{0,2}([0-9]+)")
#: A digit group next to a span that looks like a part of the same number.
_JOINED_BEFORE = re.compile(r"[0-9][().,/_-]$")
_JOINED_AFTER = re.compile(r"[().,/_-][0-9]")
_SPELLED = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:@|[\[({] ?at ?[\])}]) ?"
    r"[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({] ?dot ?[\])}]) ?[A-Za-z0-9-]{1,63}){1,4}"
)
_SPELLED_HINT = re.compile(r"@|[\[({] ?at ?[\])}]")
_CUES = {
    "email": re.compile(r"mail|contact|write|@", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|client", re.I),
    "card": re.compile(r"card|visa|credit|account|payment", re.I),
    "phone": re.compile(r"phone|tel\b|call|fax|mobile|cell|\+", re.I),
    "other": re.compile(r"version|\bv\.?$|isbn|issn|order|invoice|\bid\b|\bno\b|page|token|password|key|\$|€|%|=", re.I),
}


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """The spans that the fixed patterns find: leftmost, not overlapping within a kind, in order."""
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        # The local part reaches back from the @ over all characters allowed in it.
        start = at
        while start > last and not _LOCAL_END.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        last = match.end() if match else at + 1
        at = text.find("@", last)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(map(_octet, m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() <= 40 and 14 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 10 <= len(digits_of(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data; a span may be proposed as several kinds, and spans may overlap.

    Of numbers in a row, every run of digit groups with a fitting count of
    digits is proposed, from each start the longest first.
    """
    found = []
    if _SPELLED_HINT.search(text):
        found += [("email", *m.span()) for m in _SPELLED.finditer(text)]
    for m in _NUMBERS.finditer(text) if _DIGIT.search(text) else ():
        groups = [(g.start(), g.end(), g.end() - g.start(1)) for g in _GROUP.finditer(text, *m.span())]
        for i, (start, _, _) in enumerate(groups):
            size, runs = 0, []
            for k, (_, end, digits) in enumerate(groups[i : i + MOST_DIGITS], 1):
                size += digits
                if size > MOST_DIGITS:
                    break
                if k == 4 and size <= 12 and text.count(".", start, end) == 3:
                    runs.append(("ip", start, end))
                if size >= 13:
                    runs.append(("card", start, end))
                if 7 <= size <= 15:
                    runs.append(("phone", start, end))
            found += reversed(runs)
    return found


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and of the text next to it."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    digits, groups = digits_of(own), re.findall(r"[0-9]+", own)
    sizes = [len(g) for g in groups] or [0]
    near = before + after
    return [
        *(float(kind == k) for k in KINDS),
        len(own),
        len(digits),
        len(groups),
        sizes[0],
        sizes[-1],
        max(sizes),
        min(sizes),
        float(passes_luhn(digits)),
        float(all(map(_octet, groups))),
        *(own.count(c) for c in "+(. -/,@"),
        len(set(digits)),
        float(bool(re.match(r"(19|20)[0-9]{2}[-/.]?[01][0-9]", own))),
        float(before[-1:].isspace() or not before),
        float(after[:1].isspace() or not after),
        float(after[:1].isalnum() or before[-1:].isalnum()),
        float(bool(_JOINED_BEFORE.search(before[-2:]))),
        float(bool(_JOINED_AFTER.match(after))),
        len(digits_of(near)) / (len(near) or 1),
        float(bool(_CUES[kind].search(before))),
        float(bool(_CUES["other"].search(before[-16:]))),
    ]


def _loosened(kind: str, own: str) -> list[str]:
    """Other ways to write what a pattern found."""
    if kind == "email":
        name, _, host = own.partition("@")
        return [f"{name} [at] {host}", f"{name}(at){host.replace('.', '(dot)')}", f"{name} @ {host}"]
    if kind == "phone":
        local = own.lstrip("+").partition(" ")[2] or own.lstrip("+")
        return [own.lstrip("+"), local, re.sub(r"[ ()-]+", ".", local).strip("."), re.sub(r"[() ]+", "-", local).strip("-")]
    if kind == "card":
        digits = digits_of(own)
        return [sep.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sep in (".", "_", "  ")]
    return []


def _broken(kind: str, own: str, salt: int) -> list[str]:
    """Things that look alike but are none: a wrong check digit, a number out of range, a date, a version, a sum."""
    digits = digits_of(own) or str(salt)
    if kind == "card":
        return [own[:-1] + str((int(own[-1]) + 1 + salt % 8) % 10)]
    if kind == "ip":
        return [f"{300 + salt % 600}.{own.partition('.')[2]}", f"{salt % 9}.{salt % 7}.{1000 + salt % 9000}.0"]
    if kind == "phone":
        day = f"{1990 + salt % 40}-{1 + salt % 12:02}-{1 + salt % 28:02}"
        return [day, f"{day} {salt % 24:02}", f"{salt % 900 + 100},{digits[-3:]},{digits[:3]}", digits[-7:] + str(salt)]
    return []


def examples(text: str) -> tuple[list[list[float]], list[bool], list[int]]:
    """Training rows from one text, with the verdict and the number of the kind of each."""
    rows, yes, kinds = [], [], []

    def add(whole: str, span: Span, verdict: bool) -> None:
        rows.append(features(whole, span))
        yes.append(verdict)
        kinds.append(KINDS.index(span[0]))

    found = pattern_spans(text)
    placed = {k: Taken([s for s in found if s[0] == k]) for k in KINDS}
    for kind, start, end in found:
        add(text, (kind, start, end), True)
        own, salt = text[start:end], zlib.crc32(text[start:end].encode())
        for verdict, forms in ((True, _loosened(kind, own)), (False, _broken(kind, own, salt))):
            for form in forms:
                add(text[max(0, start - CONTEXT) : start] + form + text[end : end + CONTEXT],
                    (kind, min(start, CONTEXT), min(start, CONTEXT) + len(form)), verdict)
        if kind in ("card", "phone"):
            # Two numbers in a row: each is one, a run across both or a part of one is none.
            forms = _loosened(kind, own)[1:] + [own] * (kind == "card")
            form, gap = forms[salt % len(forms)], (", ", " ", " / ")[salt // 7 % 3]
            first, second = min(start, CONTEXT), min(start, CONTEXT) + len(form + gap)
            pair = text[max(0, start - CONTEXT) : start] + form + gap + form + text[end : end + CONTEXT]
            right = [(kind, at, at + len(form)) for at in (first, second)]
            wrong = [s for s in candidates(pair) if s[0] in (kind, "card") and s not in right and Taken(right).meets(s)]
            for span in right:
                add(pair, span, True)
            for span in wrong:
                if kind == "phone" or not passes_luhn(digits_of(pair[span[1] : span[2]])):
                    add(pair, span, False)
    for span in candidates(text):
        met = {k for k, taken in placed.items() if taken.meets(span)}
        if not met:
            if span[0] == "ip" or (span[0] == "card" and not passes_luhn(digits_of(text[span[1] : span[2]]))):
                add(text, span, False)
        elif span[0] not in met:
            add(text, span, False)
    return rows, yes, kinds


class Taken:
    """Where a text is taken by spans, sorted so that a look-up takes two steps however many they are."""

    def __init__(self, spans: Iterable[Span] = ()):
        ordered = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in ordered]
        #: The furthest end of any span up to each one.
        self.ends = list(accumulate((end for _, end in ordered), max))

    def meets(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[1]

    def take(self, span: Span) -> None:
        """Add a span that meets none of the others."""
        at = bisect_left(self.starts, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])


@dataclass
class SpanModel:
    """Trees that judge candidates, and the least probability for each kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def more_spans(self, text: str, found: list[Span]) -> list[Span]:
        """Candidates that pass, surest first and of equally sure ones the first, as long as they overlap nothing found before."""
        taken = Taken(found)
        open_spans = [s for s in candidates(text) if s[0] in self.thresholds and not taken.meets(s)]
        if not open_spans:
            return []
        sure = self.trees.probability(np.array([features(text, s) for s in open_spans]))
        added, taken = [], Taken()
        for i in np.argsort(-sure.round(2), kind="stable"):
            if sure[i] >= self.thresholds[open_spans[i][0]] and not taken.meets(open_spans[i]):
                added.append(open_spans[i])
                taken.take(open_spans[i])
        return added


def fit_spans(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS, least_examples: int = LEAST_EXAMPLES) -> SpanModel | None:
    """Learn from up to ``sample_texts`` texts of each kind that the patterns find, those with the smallest hash.

    As many texts that only look alike are added.  Every fourth text of the
    sample, and all other documents, set the thresholds.  A kind with fewer than
    ``least_examples`` examples there gets the threshold ``STRICT``.  Returns
    None where the sample itself has fewer, or nothing to tell apart.
    """
    hint = F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9][0-9 .()-]{6}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]")
    hinted = documents.where(hint).select(F.xxhash64("text").alias("h"), F.md5("text").alias("m"), "text")

    def kinds_of(batch: pa.RecordBatch) -> dict[str, object]:
        found = [sorted({KINDS.index(k) for k, _, _ in pattern_spans(t.as_py())}) or [len(KINDS)] for t in batch.column(2)]
        at = pa.array([i for i, own in enumerate(found) for _ in own])
        kinds = pa.array([k for own in found for k in own], pa.int32())
        return {"h": batch.column(0).take(at), "m": batch.column(1).take(at), "kind": kinds}

    keys = store(map_rows(hinted, kinds_of, "h bigint, m string, kind int").distinct(), "personal-data-kinds")
    parts = [keys.where(F.col("kind") == i).select("h", "m").orderBy("h", "m").limit(sample_texts) for i in range(len(KINDS) + 1)]
    chosen = store(reduce(DataFrame.unionByName, parts).distinct(), "personal-data-sample")
    # The sample is bounded by the argument.
    taught = F.broadcast(chosen.where(F.pmod("h", F.lit(4)) != 0))

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        made = [examples(t.as_py()) for t in batch.column(0)]
        return {
            "rows": pa.array([np.array(r, np.float32).tobytes() for r, _, _ in made], pa.binary()),
            "yes": pa.array([y for _, y, _ in made], pa.list_(pa.bool_())),
        }

    texts = hinted.join(taught, ["h", "m"]).dropDuplicates(["h", "m"]).select("text")
    seen = map_rows(texts, rows, "rows binary, yes array<boolean>").collect()
    seen.sort(key=lambda r: bytes(r["rows"]))
    yes = np.array([x for r in seen for x in r["yes"]], bool)
    if len(yes) < least_examples or yes.all():
        return None
    trees = fit_trees(np.frombuffer(b"".join(r["rows"] for r in seen), np.float32).reshape(len(yes), -1), yes.astype(float))

    def judged(batch: pa.RecordBatch) -> dict[str, object]:
        made = [examples(t.as_py()) for t in batch.column(0)]
        table = np.array([r for rows, _, _ in made for r in rows], np.float32)
        steps = np.floor(trees.probability(table) * STEPS) if len(table) else []
        counts = Counter(zip((k for _, _, own in made for k in own), map(int, steps), (y for _, own, _ in made for y in own)))
        kinds, steps, verdicts = zip(*counts) if counts else ((), (), ())
        return {
            "kind": pa.array(kinds, pa.int32()),
            "step": pa.array(steps, pa.int32()),
            "yes": pa.array(verdicts, pa.bool_()),
            "n": pa.array(counts.values(), pa.int64()),
        }

    others = hinted.join(taught, ["h", "m"], "left_anti").select("text")
    counted = map_rows(others, judged, "kind int, step int, yes boolean, n bigint").groupBy("kind", "step")
    counts = counted.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("yes"), F.col("n")).otherwise(0)).alias("right")).collect()
    thresholds = {}
    for i, kind in enumerate(KINDS):
        own = sorted(((r["step"], r["n"], r["right"]) for r in counts if r["kind"] == i), reverse=True)
        if sum(n for _, n, _ in own) < least_examples:
            thresholds[kind] = STRICT
        elif any(right for _, _, right in own):
            step, n, right = np.array(own).T
            if (good := np.flatnonzero(right.cumsum() / n.cumsum() >= PRECISION)).size:
                thresholds[kind] = max(0.9, float(step[good[-1]]) / STEPS)
    return SpanModel(trees, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """All spans of personal data in each text of ``documents``.

    Returns per input row ``doc_id``, ``base`` (what the fixed patterns find)
    and ``spans`` (with what the trees add), each a list of kind, start and end
    in code points, end exclusive, by start and kind.  NULL and empty texts
    have none.  Without a ``model`` one is learned from ``documents``.
    """
    model = model or fit_spans(documents)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        base, spans = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = pattern_spans(text)
            more = shared.value.more_spans(text, found) if shared.value else []
            for out, own in ((base, found), (spans, in_order([*found, *more]))):
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in own])
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return {"doc_id": batch.column(0), "base": pa.array(base, span), "spans": pa.array(spans, span)}

    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    picked = documents.select(F.col("doc_id").cast("bigint"), "text")
    return map_rows(picked, rows, f"doc_id bigint, base {span}, spans {span}")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first one names the kind."""
    parts, last = [], 0
    for kind, start, end in in_order(spans):
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def personal_data_report(found: DataFrame) -> DataFrame:
    """Per row of ``find_personal_data``: the patterns' counts by kind, a digest of their spans, and all spans as text."""

    def written(column: str):
        each = F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(each, ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans")
    )
