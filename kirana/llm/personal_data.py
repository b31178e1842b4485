"""Find personal data by its form, and unseen identifiers by the words around them.

E-mail addresses, IP addresses, payment card and phone numbers are found by
their form.  The words before and after each of them ("call me on ...", "card =
...") become patterns.  Spark scores the graph of patterns and values in
rounds: a pattern is as good as the share of its distinct values already known
to be of a kind, and every value of a good pattern becomes known, which may make
further patterns good.  The rounds end when one adds nothing.  Values that only
a good pattern reveals are reported beside the plain ones.

The text is read once.  The rounds work on the values and their patterns alone,
as counts per pattern and joins; nothing but the end of the rounds is decided
outside Spark.

Defined cases: null and empty texts hold nothing; positions count characters,
the end is exclusive; only text outside plain values is searched for others; a
value of few letters and digits, such as a year or a count, is known only after
the words it was found with; digit groups joined by spaces, brackets, dots or
hyphens are one value, the same one however they are joined; ids may be null or
repeated.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.textmap import map_texts
from kirana.session import cut_lineage, scratch_path

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone"]
#: A pattern needs this many known values, and this share of known among its distinct values.
LEAST_KNOWN, LEAST_SHARE = 3, 0.6
#: Letters and digits of a value that is the same identifier wherever it stands.
DISTINCT_LENGTH = 6
#: Characters on each side of a value in which its neighbouring words are looked for.
REACH = 80

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile("[0-9@]")
_BREAKS = frozenset(" \t\r\n\f\v\xa0\"',;")
_REST = re.compile(r"[^\s\"',;]*")
_GROUPS = re.compile(r"[0-9]+(?:[ \t\xa0().\u2010-\u2013-]{1,4}[0-9]+)+")
_JOINTS = re.compile(r"[\s().\u2010-\u2013-]+")
_LABEL = re.compile(r"[^\W\d_]{2,30}[:=#]+")
_WORD = re.compile(r"[^\W\d_]+|[0-9]+|[\r\n]+")

SPAN = "struct<start: long, end: long, kind: string>"
PLACE = "struct<value: string, patterns: array<string>, start: long, end: long, kind: string>"


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    """An address starts with the longest run of its characters before an @ sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Values found by their form: start, end and kind, sorted."""
    if not text:
        return []
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*match.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _other_values(text: str, free: int, stop: int):
    """Start and end of everything between two positions that holds a digit or an @ sign."""
    while mark := _MARK.search(text, free, stop):
        start = mark.start()
        while start > free and text[start - 1] not in _BREAKS:
            start -= 1
        groups = None if text[mark.start() - 1:mark.start()].isalpha() else _GROUPS.match(text, mark.start(), stop)
        free = end = _REST.match(text, groups.end() if groups else mark.start(), stop).end()
        label = _LABEL.match(text, start, mark.start())
        if label and not text[max(0, start - 4):start].rstrip().endswith((":", "=", "#")):
            start = label.end()
        while end > start and text[end - 1] in ".:!?)]}>":
            end -= 1
        opening = "[{<" if ")" in text[start:end] else "([{<"
        while start < end and text[start] in opening:
            start += 1
        if start < end:
            yield start, end


def _patterns(text: str, start: int, end: int) -> list[str]:
    """What surrounds a value: two words before, two after, one on each side, and a word that labels it."""
    before = text[max(0, start - REACH):start]
    left = ["\n", "\n", *map(_word, _WORD.findall(before)[-2:])][-2:]
    right = [*map(_word, _WORD.findall(text[end:end + REACH])[:2]), "\n", "\n"][:2]
    found = [(*left, "_"), (left[1], "_", right[0]), ("_", *right)]
    if before.rstrip(" \t([{<").endswith((":", "=", "#")):
        found.append((left[1], ":", "_"))
    return [" ".join(p) for p in found if any(w[0].isalpha() for w in p)]


def _word(word: str) -> str:
    """Words in lower case; numbers count as one word, and so do line breaks."""
    return word.lower() if word[0].isalpha() else "\n" if word.isspace() else "0"


def _places(text: str | None, spans: list[tuple[int, int, str]]) -> list[dict]:
    """Every value with its patterns, and with its kind where the form already shows it."""
    if not text:
        return []
    found, free = [], 0
    for start, end, kind in [*spans, (len(text), len(text), None)]:
        found += [(a, b, None) for a, b in _other_values(text, free, max(free, start))]
        if kind:
            found.append((start, end, kind))
        free = max(free, _REST.match(text, end).end())
    out = []
    for start, end, kind in found:
        value, patterns = text[start:end].lower(), _patterns(text, start, end)
        if kind != "ip" and not any(map(str.isalpha, value)):
            value = _JOINTS.sub("", value)
        if sum(map(str.isalnum, value)) < DISTINCT_LENGTH:
            value = f"{value} {' '.join(patterns[:1])}"
        out.append({"value": value, "patterns": patterns, "start": start, "end": end, "kind": kind})
    return out


def reveal(places: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of all values known in the end; needs ``value``, ``patterns`` and ``kind`` (null if unknown)."""
    known = cut_lineage(places.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind")))
    edges = places.select(F.explode("patterns").alias("pattern"), "value").distinct()
    # A pattern with fewer values can never become good.
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_KNOWN)
    edges = cut_lineage(edges.join(sizes, "pattern"))
    while True:
        shares = edges.join(known, "value").groupBy("pattern", "kind", "n").agg(F.count("*").alias("k"))
        good = shares.where((F.col("k") >= LEAST_KNOWN) & (F.col("k") >= LEAST_SHARE * F.col("n"))).select(
            "pattern", F.struct((F.col("k") / F.col("n")).alias("share"), "kind").alias("vote"))
        found = cut_lineage(edges.join(known, "value", "left_anti").join(good, "pattern").groupBy("value").agg(
            F.max("vote")["kind"].alias("kind")))
        if found.isEmpty():
            return known
        # Both parts are stored already; storing them together again would write ever more small files.
        known = known.union(found)


def find_personal_data(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns plus ``plain`` and ``spans``, both sorted arrays of start, end and kind."""
    def work(texts: list) -> list:
        plain = [plain_spans(t) for t in texts]
        return [[[{"start": a, "end": b, "kind": k} for a, b, k in p] for p in plain],
                [_places(t, p) for t, p in zip(texts, plain)]]

    path = scratch_path(docs.sparkSession, "personal-data")
    # Rows are numbered as they are written, so the numbers stay the same in every later read.
    map_texts(docs.withColumn("__row", F.monotonically_increasing_id()), [*keep, "__row"], text_col,
              f"plain array<{SPAN}>, __places array<{PLACE}>", lambda: work).write.parquet(path)
    read = docs.sparkSession.read.parquet(path)
    places = read.select("__row", F.explode("__places").alias("at")).select("__row", "at.*")
    # Places with a kind are plain spans already; the rest count only where their value is revealed.
    extra = places.where("kind is null").drop("kind").join(reveal(places), "value").groupBy("__row").agg(
        F.collect_set(F.struct("start", "end", "kind")).alias("__extra"))
    return read.join(extra, "__row", "left").select(
        *keep, "plain", F.array_sort(F.concat("plain", F.coalesce("__extra", F.array().cast(f"array<{SPAN}>"))),
                                     lambda a, b: _by_start(a, b)).alias("spans"))


def _by_start(a, b):
    def rank(x):
        return x["start"] * len(KINDS) + F.array_position(F.lit(KINDS), x["kind"])

    return F.signum(rank(a) - rank(b)).cast("int")


def mask(text: str | None, spans: list) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans by the first."""
    if not text or not spans:
        return text
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])
