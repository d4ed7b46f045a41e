"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Exact patterns with their checks give the base spans, which are always kept.  Loose generators
propose further, overlapping spans, such as numbers grouped in unusual ways or spelled-out
addresses.  Boosted trees judge each by its form and its surroundings, against a threshold per
kind that is set for precision.  They learn from the base spans of the texts themselves, also
rewritten in other ways, and from the same spans spoilt so that they are no personal data.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.boosted_trees import BoostedTrees, boost
from shelterstar.llm.common import class_sample, stored, table

KINDS = ("email", "ip", "card", "phone")
#: Spans of each kind to learn from, about.
TRAIN_SPANS = 1000
#: The share of a threshold's picks that must be right on spans not trained on.
PRECISION = 0.99
AROUND = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
#: A dotted number starts where its digits start, so a match never has to begin inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Loose generators and what a text must contain for them in lower case, or a digit.  Those that look ahead propose a span at every group.
_LOOSE = (
    ("email", ("@", "(at)", "[at]", " at "), re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,63}(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?| dot )[\w-]{2,63}){1,4}(?![\w-])", re.I)),
    ("ip", (), re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\.|\[\.\]|\(\.\)) ?[0-9]{1,3}){3}(?![0-9.])")),
    ("card", (), re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")),
    ("card", (), re.compile(r"(?<![0-9])(?=([0-9]{4}(?:[ ./_-]{1,2}[0-9]{4}){3}(?![0-9])))")),
    ("card", (), re.compile(r"(?<![0-9])(?=([0-9]{4}(?:[ ./_-]{1,2}[0-9]{2,6}){2,4}(?![0-9])))")),
    ("phone", (), re.compile(r"(?<![0-9])(?=((?:\+[0-9]{1,3}[ .-]?)?(?:00)?\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,4}\)?){2,4}(?![0-9])))")),
    ("phone", (), re.compile(r"(?<![0-9])[0-9]{7,15}(?![0-9])")),
    *(("phone", (), re.compile(rf"(?<![0-9])(?=(?:[ ()./-]*[0-9]){{7}})(?=(\(?[0-9]{{1,12}}\)?(?:[ ./-]{{1,2}}\(?[0-9]{{2,12}}\)?){{{n}}}(?![0-9])))")) for n in range(1, 5)),
)
#: Words that go before personal data of each kind.
_CLUES = (("mail", "contact", "write"), ("ip", "host", "server", "address"), ("card", "visa", "credit", "karte", "tarjeta", "carte"), ("tel", "phone", "call", "fax", "mobile"))

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address has one @, so look left and right of each in turn."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in code points, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str) -> list[Span]:
    """Further spans of the loose generators; they may overlap."""
    number, lower = bool(_DIGIT.search(text)), text.lower()
    asked = [(kind, pattern) for kind, needs, pattern in _LOOSE if (any(n in lower for n in needs) if needs else number)]
    return list(dict.fromkeys((kind, *m.span(pattern.groups)) for kind, pattern in asked for m in pattern.finditer(text)))


def _features(kind: str, value: str, before: str, after: str) -> list[float]:
    """Form of a span and what stands around it."""
    digits, groups = _digits(value), re.findall("[0-9]+", value)
    before, clues = before.lower(), _CLUES[KINDS.index(kind)]
    return [
        KINDS.index(kind),
        len(value),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        len(digits) >= 13 and luhn(digits),
        len(groups) == 4 and all(int(g[:9]) < 256 for g in groups),
        value.startswith(("+", "00")),
        len(set(re.sub(r"[\w ]", "", value))),
        "@" in value or "at" in value.lower(),
        sum(c.isalpha() for c in value) / max(len(value), 1),
        any(c in before for c in clues),
        before[-1:].isalnum() or before[-1:] in tuple("#=/_-."),
        after[:1].isalnum() or after[:1] in tuple("%/_="),
        kind == "phone" and before.rstrip(" ()./-")[-1:].isdigit(),
    ]


def _rewritten(kind: str, value: str, draw: random.Random) -> str:
    """The same data in another usual form."""
    if kind == "email":
        return value.replace("@", draw.choice([" at ", " (at) ", "[at]", " @ "])).replace(".", draw.choice([".", " dot "]))
    if kind == "ip":
        return value.replace(".", draw.choice(["[.]", " . ", "(.)"]))
    if kind == "card":
        digits = _digits(value)
        return draw.choice([".", "/", "  ", "_"]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    return draw.choice(["00", ""]) + value[1:]


def _spoilt(kind: str, value: str, draw: random.Random) -> str:
    """A similar text that is no personal data: numbers that fail their check, or sentences with 'at' and no blank between them."""
    if kind == "email":
        name, _, domain = value.partition("@")
        return f"{name} at {domain.partition('.')[0]}.{draw.choice(['The', 'Then', 'And', 'A'])}"
    if kind == "ip":
        return ".".join(str(draw.randrange(256, 999)) for _ in range(4))
    if kind == "card":
        digits = _digits(value)
        wrong = digits[:-1] + str((int(digits[-1]) + draw.randrange(1, 10)) % 10)
        return draw.choice(["", " ", "-", "."]).join(wrong[k : k + 4] for k in range(0, len(wrong), 4))
    return draw.choice(["{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(draw.randrange(1900, 2100), draw.randrange(10, 99), draw.randrange(10, 99))


def _local_numbers(value: str, before: str, draw: random.Random) -> list[tuple[str, str, int]]:
    """(value, before, label) of a phone number without a plus: only a word such as 'call' tells it from any other number.

    The last label is that of its second half alone.
    """
    digits, cut, clues = draw.choice(["0", ""]) + _digits(value)[-draw.randrange(7, 11) :], draw.choice([0, 3, 4]), _CLUES[KINDS.index("phone")]
    first, rest = draw.choice(["", "", f"00{draw.randrange(1, 999)} "]) + digits[:cut] + (draw.choice(" -/") if cut else ""), digits[cut:]
    plain = re.sub("|".join(clues), "", before, flags=re.I)
    lead = f"{plain} {draw.choice(clues)}{draw.choice([' ', ': ', '. '])}"
    return [(first + rest, lead[-AROUND:], 1), (first + rest, plain, 0), *([(rest, (lead + first)[-AROUND:], 0)] if first else [])]


def _is_free(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span overlaps none of these, which are in order and don't overlap each other."""
    before = bisect_left(taken, (end, end)) - 1
    return before < 0 or taken[before][1] <= start


@dataclass
class SpanJudge:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def added(self, text: str, base: list[Span]) -> list[Span]:
        """Proposed spans over their threshold that overlap no base span nor a likelier one."""
        taken: list[tuple[int, int]] = []
        for _, a, b in sorted(base, key=lambda s: s[1:]):
            if taken and a < taken[-1][1]:
                a, b = taken[-1][0], max(b, taken.pop()[1])
            taken.append((a, b))
        free = [s for s in proposals(text) if _is_free(taken, *s[1:])]
        if not free:
            return []
        rows = [_features(kind, text[a:b], text[max(0, a - AROUND) : a], text[b : b + AROUND]) for kind, a, b in free]
        out, chosen = [], []
        for p, (kind, a, b) in sorted(zip(self.trees.probability(np.array(rows, float)), free), key=lambda x: (-x[0], x[1])):
            if p >= self.thresholds.get(kind, 2) and _is_free(chosen, a, b):
                out.append((kind, a, b))
                insort(chosen, (a, b))
        return out


def fit(examples: list[tuple[str, str, str, str]]) -> SpanJudge | None:
    """Learn from (kind, value, before, after) of base spans; None if there are too few."""
    if len(examples) < 20:
        return None
    draw, rows, labels, kinds, test = random.Random(1), [], [], [], []
    for k, (kind, value, before, after) in enumerate(examples):
        forms = [(value, before, 1), (_rewritten(kind, value, draw), before, 1), (_spoilt(kind, value, draw), before, 0), (_spoilt(kind, value, draw), before, 0)]
        for form, lead, label in forms + (_local_numbers(value, before, draw) if kind == "phone" else []):
            rows.append(_features(kind, form, lead, after))
            labels.append(label)
            kinds.append(kind)
            test.append(k % 3 == 0)
    x, y, kinds, test = np.array(rows, float), np.array(labels, float), np.array(kinds), np.array(test)
    trees, thresholds = boost(x[~test], y[~test]), {}
    p = trees.probability(x)
    for kind in KINDS:
        own = test & (kinds == kind)
        fine = [t for t in np.linspace(0.5, 0.99, 50) if (p[own] >= t).any() and y[own][p[own] >= t].mean() >= PRECISION]
        thresholds |= {kind: float(fine[0])} if fine else {}
    return SpanJudge(trees, thresholds)


def _texts(column: pa.Array) -> Iterator[str]:
    return (t or "" for t in column.to_pylist())


def train(docs: DataFrame, spans: int = TRAIN_SPANS) -> SpanJudge | None:
    """A judge from about so many base spans of each kind, drawn from those of all documents.

    Only the drawn spans with their surroundings reach the driver.  Repeated ones count once.
    """

    @F.arrow_udf("array<struct<kind:string,value:string,before:string,after:string>>")
    def examples(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(c, pa.string()) for c in ("kind", "value", "before", "after")]))
        return pa.array([[{"kind": k, "value": t[a:b], "before": t[max(0, a - AROUND) : a], "after": t[b : b + AROUND]} for k, a, b in base_spans(t)] for t in _texts(texts)], kind)

    columns = ("kind", "value", "before", "after")
    found = stored(docs.select(F.inline(examples.asNondeterministic()("text"))).distinct(), "personal_data")
    drawn, _ = class_sample(found.select(F.struct(*columns).alias("doc_id"), *columns), "kind", spans)
    return fit(sorted(tuple(r) for r in drawn.select(*columns).collect()))


SPANS = "array<struct<kind:string,start:long,end:long>>"


def personal_data(text: Column, judge: SpanJudge | None) -> Column:
    """A struct (base, spans) for each text: the base spans, and all spans, by kind, then start; null counts as empty."""

    @F.arrow_udf(f"base {SPANS}, spans {SPANS}")
    def of_text(texts: pa.Array) -> pa.Array:
        base, spans = [], []
        for t in _texts(texts):
            own = base_spans(t)
            more = judge.added(t, own) if judge else []
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in part] for part in (own, sorted(own + more, key=lambda s: (KINDS.index(s[0]), s[1:])))]
            base.append(rows[0])
            spans.append(rows[1])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(base, kind), pa.array(spans, kind)], ["base", "spans"])

    return of_text.asNondeterministic()(text)


def redacted(text: Column, judge: SpanJudge | None) -> Column:
    """The text with every span replaced by its kind, as in [EMAIL]; of overlapping spans the first stands for all."""

    @F.arrow_udf("string")
    def of_text(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            own = base_spans(t or "")
            parts, free = [], 0
            for a, b, kind in sorted((a, b, kind) for kind, a, b in own + (judge.added(t or "", own) if judge else [])):
                if a >= free:
                    parts += [t[free:a], f"[{kind.upper()}]"]
                free = max(free, b)
            out.append("".join([*parts, t[free:]]) if parts else t)
        return pa.array(out, pa.string())

    return of_text.asNondeterministic()(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """docs with personal data replaced in text, and n_chars, if there is one, to match; nothing else changes.

    Null and empty texts stay as they are, as do rows with nulls elsewhere; repeated rows stay.
    """
    out = docs.withColumn("text", redacted(F.col("text"), train(docs)))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of base spans of each kind, a digest of them, and all spans as text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    found = docs.select("doc_id", personal_data(F.col("text"), train(docs)).alias("p")).select("doc_id", "p.*")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
