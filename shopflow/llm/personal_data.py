"""Find personal data in documents: by exact rules, and by what weak labelers agree on.

E-mail addresses, IP addresses, payment cards and international phone numbers
follow exact rules and are always reported.  Other number groups and long mixed
tokens may be account numbers, local phone numbers or credentials.  For each
such candidate, labelers look at its form, at word lists for its surroundings
and at how it is written, and vote for, against or not at all.  Expectation
maximisation estimates how reliable each labeler is from how often each
combination of votes occurs in the corpus, and a logistic classifier on votes
and shape, trained on the resulting beliefs, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("number", "secret")
_ZONE = re.compile(r"[0-9+][0-9+ ().\-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = re.compile("[0-9]")
_NUMBER = re.compile(r"[0-9(][0-9 ()./-]{6,30}[0-9]")
_RUN = re.compile(r"[0-9(][0-9 ()./-]{7,}+")
#: Local phone and social security numbers, dates and undivided numbers, each standing by itself.
_COMPLETE = re.compile(r"(?<![0-9])(?<![0-9][.-])(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
                       r"|[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}|[0-9]{7,}+)(?![.-]?[0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+=*")
_WORD = re.compile(r"[^\W\d_]+")
#: Words that announce personal numbers or credentials, and words that announce other numbers.
PERSONAL = frozenset("token key secret password passwd pwd apikey auth bearer credential ssn social security iban"
                     " account konto cuenta compte phone tel telephone telefon mobile fax call passport tax".split())
IMPERSONAL = frozenset("version page pages chapter isbn issn doi date year figure table section vol no commit build sha".split())
VOTERS = 6


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; each ``@`` is looked at once, so long runs cost no more than their length."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything the exact rules find, in order."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for zone in _ZONE.finditer(text):
        lo, hi = zone.span()
        if hi - lo < 7:
            continue
        for m in _IP.finditer(text, lo, hi):
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, lo, hi):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, lo, hi):
            if 10 <= len(_DIGITS.findall(m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _votes(text: str, start: int, end: int, kind: int) -> tuple[list[int], int]:
    """Each labeler's vote (1 personal, -1 not, 0 none) on a candidate, and its shape as a number below 32."""
    body, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 1]
    near = {w.lower() for w in _WORD.findall(before)[-3:]}
    digits = sum(map(str.isdigit, body))
    kinds = len(set(body))
    votes = [
        1 if near & PERSONAL else 0,
        -1 if near & IMPERSONAL else 0,
        1 if before.rstrip(" \"'")[-1:] in ("=", ":") else -1,
        1 if before[-1:] in ("\"", "'") and after in ("\"", "'") else 0,
        (1 if kinds >= 12 else -1) if kind else (1 if re.fullmatch(r"\d{3}-\d{2}-\d{4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}", body) else 0),
        (1 if 0.15 < digits / len(body) < 0.95 else -1) if kind else (-1 if re.fullmatch(r"\d{1,4}([./-])\d{1,2}\1\d{1,4}", body) or digits > 16 else 0)]
    return votes, kind * 16 + min(3, len(body) // 12) * 4 + min(3, int(4 * digits / len(body)))


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Groups of digits that may be one number; a run of several complete numbers is cut behind each of them."""
    for run in _RUN.finditer(text):
        ends = [m.end() for m in _COMPLETE.finditer(text, *run.span())]
        cuts = [run.start(), *ends[:-1], run.end()]
        for lo, hi in zip(cuts, cuts[1:]):
            yield from (m.span() for m in _NUMBER.finditer(text, lo, hi))


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """``(start, kind, end, code)`` of what may be personal data beside the known spans; the code has votes and shape."""
    found, done = [], 0
    for lo, _, hi in [*known, (len(text), 0, len(text))]:
        if lo > done:
            between = text[done:lo]
            found += [(done + a, 0, done + b) for a, b in numbers(between)]
            found += [(done + m.start(), 1, done + m.end()) for m in _SECRET.finditer(between)]
        done = max(done, hi)
    last = 0
    for start, kind, end in sorted(found):
        if start < last:
            continue
        digits = len(_DIGITS.findall(text, start, end))
        if digits < 7 if kind == 0 else not digits:
            continue
        last = end
        votes, shape = _votes(text, start, end, kind)
        code = 0
        for vote in votes:
            code = 3 * code + vote + 1
        yield start, kind, end, code * 32 + shape


_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("code", pa.int32())]))
_SPANS = "array<struct<start:int,kind:int,end:int,code:int>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, more = [], []
        for cell in batch.column("text"):
            text = cell.as_py() or ""
            sure = base_spans(text)
            base.append([{"start": a, "kind": k, "end": b, "code": -1} for a, k, b in sure])
            more.append([{"start": a, "kind": k + len(BASE_KINDS), "end": b, "code": c}
                         for a, k, b, c in (candidates(text, sure) if _DIGITS.search(text) else ())])
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "base": pa.array(base, _SPAN), "more": pa.array(more, _SPAN)})


def accepted_codes(codes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> list[int]:
    """The combinations of votes and shape that count as personal data, given how often each occurs."""
    if not len(codes):
        return []
    votes = (codes[:, None] // 32 // 3 ** np.arange(VOTERS)[::-1]) % 3  # 0 against, 1 none, 2 for
    spoken = np.eye(3)[votes]
    belief = 1 / (1 + np.exp(-(votes - 1).sum(axis=1).astype(float)))
    for _ in range(rounds):
        rates = [(spoken * (counts * w)[:, None, None]).sum(axis=0) + 1 for w in (belief, 1 - belief)]
        rates = [r / r.sum(axis=1, keepdims=True) for r in rates]
        # A labeler may be useless, but not worse than chance: agreeing with itself reversed is no evidence.
        gain = np.log(rates[0] / rates[1])
        gain[:, 2], gain[:, 0] = np.maximum(gain[:, 2], 0), np.minimum(gain[:, 0], 0)
        prior = np.log(((counts * belief).sum() + 1) / ((counts * (1 - belief)).sum() + 1))
        belief = 1 / (1 + np.exp(-np.clip(prior + (spoken * gain).sum(axis=(1, 2)), -30, 30)))
    shape = np.eye(32)[codes % 32]
    features = np.concatenate((spoken.reshape(len(codes), -1), shape, np.ones((len(codes), 1))), axis=1)
    theta, weight = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(500):
        chance = 1 / (1 + np.exp(-np.clip(features @ theta, -30, 30)))
        theta -= 2.0 * (features.T @ ((chance - belief) * weight) + 1e-4 * theta)
    return codes[features @ theta > 0].tolist()


def _learned_codes(found: DataFrame) -> list[int]:
    """What the labelers accept, from all candidates in column ``more``."""
    # Six votes and 32 shapes: at most 23,328 combinations, however large the corpus.
    codes = found.select(F.explode("more.code").alias("code")).groupBy("code").count().toPandas().sort_values("code")
    return accepted_codes(codes["code"].to_numpy().astype(np.int64), codes["count"].to_numpy().astype(float))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every document.

    Returns one row per input row: ``id_column``, ``base`` (spans of the exact
    rules) and ``spans`` (those and the added ones), both arrays of ``start``,
    ``kind`` and ``end`` in code points, ordered by start and then kind.  Kinds
    number ``BASE_KINDS`` and then ``ADDED_KINDS``.  Null texts have no spans.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = stored(rows.mapInArrow(_find, f"id {kind}, base {_SPANS}, more {_SPANS}"), "personal-data")
    good = _learned_codes(found.select("more"))
    bare = "x -> struct(x.start, x.kind, x.end)"
    added = f"filter(more, x -> array_contains(array({', '.join(map(str, good))}), x.code))" if good else f"cast(array() as {_SPANS})"
    return found.select(F.col("id").alias(id_column), F.expr(f"transform(base, {bare})").alias("base"),
                        F.expr(f"array_sort(transform(concat(base, {added}), {bare}))").alias("spans"))


def _redact(column: str, accepted: list[int]):
    good = frozenset(accepted)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f"<{k.upper()}>" for k in BASE_KINDS + ADDED_KINDS]
        for batch in batches:
            texts = []
            for cell in batch.column(column):
                text = cell.as_py()
                if text and ("@" in text or _DIGITS.search(text)):
                    sure = base_spans(text)
                    more = [(a, k + len(BASE_KINDS), b) for a, k, b, c in candidates(text, sure) if c in good]
                    parts, done = [], 0
                    for start, kind, end in sorted(sure + more):
                        if start >= done:
                            parts += [text[done:start], names[kind]]
                        done = max(done, end)
                    text = "".join([*parts, text[done:]])
                texts.append(text)
            at = batch.schema.get_field_index(column)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return redact


def redact_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns, with every span of personal data in the text replaced by its kind, such as ``<EMAIL>``."""
    rows = documents.select(F.lit(0).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(_find, f"id int, base {_SPANS}, more {_SPANS}")
    return documents.mapInArrow(_redact(text_column, _learned_codes(found)), documents.schema)
