"""Personal data in texts: fixed forms, and identifiers found by their context.

Email addresses, IP addresses, payment cards and phone numbers have fixed forms.
These entities and machine-made keys are the seeds of a bootstrapping search: what
stands before a seed, how it begins and how it is built become patterns, patterns are
scored by the share of trusted strings they extract, and strings gain trust from the
patterns that extract them.  The words before a string count for all kinds alike.
Patterns that end up trusted mark identifiers which no fixed form caught, such as keys
with few digits, phone numbers without a plus or a phone number run into a card.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from railyard.session import cut_lineage

from .stored import stored
from .text_arrays import TextBlock, map_texts

KINDS = ["email", "ip", "card", "phone", "secret"]
_SIGNS = np.isin(np.arange(256), np.frombuffer(b"0123456789@=:\"'", np.uint8))
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEY = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,}+")
_NUMBER = re.compile(r"(?<![A-Za-z0-9_+-])\(?[0-9]++(?:(?:\) ?|[ .-])[0-9]{2,}+)*+")
_BEFORE = re.compile(r"([A-Za-z_]+)([^A-Za-z0-9\n]{1,5})$")
_WORDLIKE = re.compile(r"[A-Za-z0-9_]")
_PIECE = re.compile(r"[^ ]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    """Leftmost addresses; each @ is looked at once, so long texts take linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def fixed_forms(text: str) -> tuple[list, list]:
    """(start, end, kind) of the entities of fixed form, and the number runs that
    looked like a card or phone number but hold too many or wrong digits."""
    found = [(*span, 0) for span in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(map(_is_byte, m.groups()))]
    rest = []
    for kind, form, holds in ((2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        for m in form.finditer(text):
            (found if holds(m[0]) else rest).append((*m.span(), kind))
    return sorted(found, key=lambda x: (x[0], x[2])), rest


def _apart(form: re.Pattern, text: str, found: list):
    """Matches that touch none of the entities found."""
    at = 0
    for m in form.finditer(text):
        while at < len(found) and found[at][1] <= m.start():
            at += 1
        if at == len(found) or found[at][0] >= m.end():
            yield m


def candidates(text: str, found: list, rest: list) -> list:
    """(start, end, kind, seed, patterns) of strings that may be identifiers."""
    out = []
    shape = lambda a, b: "built " + re.sub("[0-9]", "9", text[a:b])

    def context(a: int) -> list:
        before = _BEFORE.search(text, max(0, a - 24), a)
        return [f"after {before[1].lower()}{before[2]}"] if before else []

    for a, b, kind in found:
        out.append((a, b, kind, True, context(a) + ([shape(a, b)] if kind in (2, 3) else [])))
    for a, b, kind in rest:  # parts of a too long run, as far as a card number reaches
        groups = [(*m.span(), len(_digits(m[0]))) for m in _PIECE.finditer(text, a, b)]
        groups = [g for g in groups if g[2]]
        for i, (start, _, _) in enumerate(groups):
            if kind == 3 and text[start] != "+":
                continue
            digits = 0
            for _, end, more in groups[i:i + 19]:
                digits += more
                if digits > 19:
                    break
                if (start, end) != (a, b) and (_is_phone if kind == 3 else _is_card)(text[start:end]):
                    out.append((start, end, kind, False, [shape(start, end)]))
    for m in _apart(_NUMBER, text, found):
        digits, patterns = len(_digits(m[0])), context(m.start())
        if patterns and 7 <= digits <= 19 and not _WORDLIKE.match(text, m.end()):
            out.append((*m.span(), 2 if digits > 15 else 3 if digits > 9 else 4, False, patterns))
    for m in _apart(_KEY, text, found):
        a, b = m.span()
        digits, letters = len(_digits(m[0])), sum(c.isalpha() for c in m[0])
        if letters and (digits or text[a - 1:a] in ("=", ":", '"', "'")):
            out.append((a, b, 4, b - a >= 16 and digits >= 3, [f"begins {m[0][:4]} {b - a}"] + context(a)))
    return out


def _scan(block: TextBlock) -> list:
    spans, strings = [[]] * len(block), [[]] * len(block)
    for i in np.flatnonzero(block.per_text(_SIGNS[block.data])):
        text = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found, rest = fixed_forms(text)
        spans[i] = [{"start": a, "kind": k, "end": b} for a, b, k in found]
        strings[i] = [{"start": a, "kind": k, "end": b, "seed": s, "value": text[a:b], "patterns": p}
                      for a, b, k, s, p in candidates(text, found, rest)]
    span = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]
    more = [("seed", pa.bool_()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]
    return [pa.array(spans, pa.list_(pa.struct(span))), pa.array(strings, pa.list_(pa.struct(span + more)))]


def trusted_patterns(strings: DataFrame, rounds: int = 3, support: int = 3, trust: float = 0.6) -> DataFrame:
    """The patterns that extract at least ``support`` different seeds and whose strings
    are trusted at ``trust`` or more on average.

    ``strings`` has value, seed and patterns, one row per occurrence.  Each round
    scores patterns by the mean trust of their strings, then strings by their best
    pattern; seeds stay fully trusted.  Patterns are stored between rounds, so that one
    with very many strings is joined by broadcast while the patterns fit.
    """
    edges = cut_lineage(strings.select(F.xxhash64("value").alias("value"), "seed", F.explode("patterns").alias("pattern"))
                        .groupBy("pattern", "value").agg(F.max("seed").cast("double").alias("seed")))
    trusted = edges.withColumn("trust", F.col("seed"))
    for i in range(rounds):
        patterns = trusted.groupBy("pattern").agg(F.sum("seed").alias("seeds"), F.avg("trust").alias("score"))
        if i < rounds - 1:
            known = stored(patterns.filter(F.col("seeds") >= support).select("pattern", "score"), "patterns")
            values = edges.join(known, "pattern").groupBy("value").agg(F.max("score").alias("score"))
            trusted = edges.join(values, "value", "left").withColumn(
                "trust", F.greatest("seed", F.coalesce("score", F.lit(0.0)))).drop("score")
    return stored(patterns.filter((F.col("seeds") >= support) & (F.col("score") >= trust)).select("pattern"), "trusted-patterns")


def personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", **search) -> DataFrame:
    """The ``keep`` columns of each document with ``base``, its entities of fixed form,
    and ``spans``, those and the identifiers found by context, as (start, kind, end) in
    characters, ordered by start and kind; kind counts from 0 through KINDS.

    Null text counts as empty.  Repeated rows each get their own result, extra columns
    are ignored and an empty table gives an empty result.  ``search`` goes to
    trusted_patterns.
    """
    span = "struct<start: bigint, kind: int, end: bigint>"
    rows = cut_lineage(map_texts(docs, list(keep), text, f"_base array<{span}>, _strings array<struct<start: bigint, kind: int, "
                                 "end: bigint, seed: boolean, value: string, patterns: array<string>>>", _scan).withColumn("_row", F.monotonically_increasing_id()))
    strings = rows.filter(F.size("_strings") > 0).select("_row", F.explode("_strings").alias("s")).select("_row", "s.*")
    found = (strings.filter(~F.col("seed") | (F.col("kind") == KINDS.index("secret")))
             .withColumn("pattern", F.explode("patterns")).join(trusted_patterns(strings, **search), "pattern", "left_semi")
             .groupBy("_row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("_more")))
    empty = F.array().cast(f"array<{span}>")
    return rows.join(found, "_row", "left").select(
        *keep, F.col("_base").alias("base"),
        F.array_sort(F.array_union("_base", F.coalesce("_more", empty))).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", **search) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets.

    Other texts, null texts and all other columns stay as they are.  Overlapping finds
    are replaced together by the first one's kind.  Rows that agree in key and text get
    the same result.
    """
    work = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    found = (personal_data(work, ("_key", "_hash"), "_text", **search).filter(F.size("spans") > 0)
             .groupBy("_key", "_hash").agg(F.first("spans").alias("_spans")))
    names = F.array(*map(F.lit, KINDS))

    def replace(done: Column, s: Column) -> Column:
        new = F.struct(F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"]), F.lit("["), names[s["kind"]], F.lit("]")).alias("out"),
                       s["end"].cast("int").alias("at"))
        longer = F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"].cast("int")).alias("at"))
        return F.when(s["start"] >= done["at"], new).otherwise(longer)

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate("_spans", start, replace, lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash"))
    return docs.join(found, same, "left").select(
        *[F.when(F.col("_spans").isNull(), F.col(c)).otherwise(clean).alias(c) if c == text else F.col(c) for c in docs.columns])
