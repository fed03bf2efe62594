"""Personal data in texts, found by weak supervision.

Strict patterns give the base spans.  Looser patterns propose further ones:
spelled-out addresses, phone numbers without a country code and the like.  For
every candidate three labelers vote yes, no or nothing: its format, a gazetteer
and the words around it.  Expectation-maximisation estimates from all votes how
reliable each labeler is, without any labels; the resulting probabilities train
a small classifier that decides on the proposed spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.shared import saved

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_BASE = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[({<](?:at|AT|arroba)[\])}>] ?[A-Za-z0-9-]{1,63}"
                        r"(?:(?: ?[\[({<](?:dot|DOT|punkt|punto|point)[\])}>] ?|\.)[A-Za-z0-9-]{1,63})+"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "phone": re.compile(r"(?<![0-9A-Za-z+.-])(?:00[0-9]{1,3}[ -])?\(?[0-9]{2,5}\)?(?:[ -][0-9]{2,4}){2,4}(?![0-9A-Za-z-])"),
}
_NUMBER = re.compile("[0-9]")

#: Common top-level domains, country calling codes, and leading digits of payment cards.
TOP_LEVEL = frozenset("com org net edu gov io info biz eu uk de fr es it nl pt br ch at be pl us ca au jp example".split())
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47",
                 "48", "49", "51", "52", "54", "55", "56", "57", "61", "62", "63", "64", "65", "66", "81", "82", "86", "90", "91",
                 "351", "352", "353", "358", "420")
CARD_STARTS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6011", "62", "65")

#: Words close to a span that speak for its kind, and those that speak against personal data.
CUES = {
    "email": r"e-?mail|mail|contact|kontakt|correo|courriel|write|reach",
    "ip": r"ip|address|adresse|host|server|client|login|from",
    "card": r"card|karte|carte|tarjeta|visa|mastercard|credit|payment",
    "phone": r"phone|tel|telefon|t[ée]l[ée]phone|tel[ée]fono|call|mobile|handy|fax|whatsapp|sms",
}
AGAINST = r"version|release|isbn|issn|order|invoice|ticket|serial|build|article|part|ref|rev"
_CUES = {k: re.compile(rf"\b(?:{v})\b", re.I) for k, v in CUES.items()}
_AGAINST = re.compile(rf"\b(?:{AGAINST})\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the digits' check sum is right."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses: the domain is searched, then the name before it."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > end:  # in steps, so that a long text is not copied for each address
            name = _LOCAL.search(text[max(end, start - 256):start])
            start -= len(name[0]) if name else 0
            if not name or len(name[0]) < 256:
                break
        if start < at:
            end = domain.end()
            yield start, end


def _valid(kind: str, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in span.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) of each kind that its strict pattern gives."""
    found = {"email": list(_emails(text)) if "@" in text else []}
    for kind, pattern in _BASE.items():
        found[kind] = [m.span() for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def votes(kind: str, text: str, start: int, end: int, strict: bool) -> tuple[int, int, int]:
    """What format, gazetteer and context say about a span: 1 yes, -1 no, 0 nothing."""
    span, digits = text[start:end], re.sub("[^0-9]", "", text[start:end])
    if kind == "email":
        known = re.split(r"[^A-Za-z0-9]+", span.rstrip(")]}> "))[-1].lower() in TOP_LEVEL
        shape = 1
    elif kind == "ip":
        first = int(span.split(".")[0] or 0) if strict else None
        known, shape = strict and 0 < first < 224 or not strict and span[0] in "23fF", 1
    elif kind == "card":
        known, shape = digits.startswith(CARD_STARTS), 1 if strict else -1
    else:
        known = digits.removeprefix("00").startswith(CALLING_CODES) if strict or digits[:2] == "00" else digits[0] == "0"
        shape = 1 if 9 <= len(digits) <= 15 else -1
    around = text[max(0, start - 40):start] + " | " + text[end:end + 20]
    context = 1 if _CUES[kind].search(around) else -1 if _AGAINST.search(around) else 0
    return shape, 1 if known else -1, context


def candidates(text: str | None) -> list[tuple[int, int, int, bool, int]]:
    """Base spans and proposed ones as (kind number, start, end, base, pattern of votes), by kind, then start.

    Proposed spans that touch a base span or an earlier proposed one are left out.
    """
    text = text or ""
    if "@" not in text and not _NUMBER.search(text) and not re.search(r"[\[({<](?:at|AT|arroba)[\])}>]", text):
        return []
    base = base_spans(text)
    spans = [(KINDS.index(k), *s, True) for k, found in base.items() for s in found]
    taken = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        taken[start:end] = True
    for kind, pattern in _LOOSE.items():
        for m in pattern.finditer(text):
            if not taken[m.start():m.end()].any():
                spans.append((KINDS.index(kind), *m.span(), False))
                taken[m.start():m.end()] = True
    return sorted((k, start, end, strict, _code(k, strict, votes(KINDS[k], text, start, end, strict)))
                  for k, start, end, strict in spans)


def _code(kind: int, strict: bool, said: Iterable[int]) -> int:
    """Kind, pattern type and three votes as one number below 216."""
    code = 2 * kind + strict
    for vote in said:
        code = 3 * code + vote + 1
    return code


def _decode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    said = np.stack([codes // 9 % 3, codes // 3 % 3, codes % 3], 1) - 1
    return codes // 54, codes // 27 % 2, said


def reliabilities(said: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: each pattern's probability, and P(vote | truth) per labeler.

    The second result has axes labeler, truth (no, yes) and vote (no, nothing,
    yes).  It starts from the assumption that labelers are right more often than not.
    """
    table = np.tile([[0.5, 0.3, 0.2], [0.2, 0.3, 0.5]], (said.shape[1], 1, 1))
    share = 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + sum(
            np.log(table[k, 1, said[:, k] + 1] / table[k, 0, said[:, k] + 1]) for k in range(said.shape[1]))
        yes = 1 / (1 + np.exp(-odds))
        share = float(np.clip((counts @ yes + 1) / (counts.sum() + 2), 0.01, 0.99))
        for k in range(said.shape[1]):
            for truth, weight in enumerate((counts * (1 - yes), counts * yes)):
                seen = np.bincount(said[:, k] + 1, weight, 3) + 10 * np.array([[0.5, 0.3, 0.2], [0.2, 0.3, 0.5]][truth])
                table[k, truth] = seen / seen.sum()
    return yes, table


def span_classifier(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a span is personal data, for each vote pattern.

    A logistic regression on votes, kind and pattern type learns from the
    probabilities that expectation-maximisation gives to the patterns.
    """
    kind, strict, said = _decode(codes)
    target, _ = reliabilities(said, counts)
    inputs = np.hstack([np.ones((len(codes), 1)), said, strict[:, None], np.eye(len(KINDS))[kind]])
    weights, penalty = np.zeros(inputs.shape[1]), np.eye(inputs.shape[1])
    for _ in range(30):
        given = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (counts * (target - given)) - penalty @ weights
        weights += np.linalg.solve(inputs.T * (counts * given * (1 - given)) @ inputs + penalty, slope)
    return 1 / (1 + np.exp(-inputs @ weights))


def personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Personal data of each document: doc_id and ``spans``, an array of (kind, start, end, base, probability).

    Positions count code points, the end excluded.  Spans are ordered by kind as
    in ``KINDS``, then start.  Base spans always stay; proposed ones need at least
    ``threshold``.  NULL and empty texts have no spans.
    """
    @F.pandas_udf("array<struct<kind:int,start:int,end:int,base:boolean,votes:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "base", "votes"), c)) for c in candidates(t)] for t in texts])

    found = saved(docs.select("doc_id", find("text").alias("found")), "personal-data")
    patterns = found.select(F.explode("found.votes").alias("votes")).groupBy("votes").count().toPandas()  # at most 216 rows
    sure = np.zeros(216)
    if len(patterns):
        sure[patterns["votes"]] = span_classifier(patterns["votes"].to_numpy(), patterns["count"].to_numpy(float))
    chance = F.array(*map(F.lit, sure.tolist()))

    def named(span: Column) -> Column:
        kind = F.get(F.array(*map(F.lit, KINDS)), span["kind"])
        return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["base"].alias("base"),
                        F.get(chance, span["votes"]).alias("probability"))

    return found.select("doc_id", F.filter(F.transform("found", named), lambda s: s["base"] | (
        s["probability"] >= threshold)).alias("spans"))
