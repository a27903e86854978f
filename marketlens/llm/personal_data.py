"""Personal data in texts: exact patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns.  Credentials have no
fixed pattern, and nobody labelled any.  Candidates are the tokens that hold a digit and the values
after field names such as "password:", up to the next blank or closing quote.  Three labelers vote
on each: its shape, a gazetteer of known beginnings and harmless values, and the words around it.
Expectation-maximisation over the counts of all vote combinations estimates how reliable each
labeler is.  The resulting probabilities train a classifier on the votes and the candidate's own
features, which decides.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
BASE_KINDS = ("email", "ip", "card", "phone")

#: A token that may be a credential: letters, digits and the signs of common encodings.
TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]*[0-9][A-Za-z0-9_+/-]*")
#: What is assigned: to the closing quote, or to the next blank without punctuation at its end.
ASSIGNED = re.compile("[=:]")
VALUE = re.compile(r"""[ \t]{0,3}(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)\]}]))""")
#: A name at its start, after an underscore or as a part in camel case, before what it is assigned.
FIELD = re.compile(
    r"(?:\b|_|(?<=[a-z])(?=[A-Z]))(?i:key|token|secret|password|passwd|pwd|credential|auth)[\"']?[ \t]{0,3}$"
)
#: Beginnings of well-known access tokens, and values that give nothing away.
KNOWN_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk-", "AIza", "eyJ")
HARMLESS = re.compile(
    r"(?i)[0-9]+(?:st|nd|rd|th|s|x|k|m|px|kb|mb|gb|km|kg|am|pm|h)?|none|null|nil|true|false|yes|no|on|off|required|optional|string"
)
PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Whether a sentence goes on after a value.
GOES_ON = re.compile(r"[ \t]+[^\W\d_]")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _is_byte(digits: str) -> bool:
    """At most 255, however many zeros lead."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    """One step for each @: what stands before it belongs to one address at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = LOCAL.match(text[done:at][::-1])
        domain = before and DOMAIN.match(text, at + 1)
        if domain:
            yield "email", at - before.end(), domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """The pattern kinds, by kind and start: leftmost matches that pass their checks."""
    found = list(_emails(text))
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _values(text: str) -> Iterator[tuple[int, int]]:
    """start and end of what stands after the name of a credential field."""
    done = 0
    for sign in ASSIGNED.finditer(text):
        if sign.start() >= done and FIELD.search(text, max(done, sign.start() - 40), sign.start()):
            value = VALUE.match(text, sign.end())
            if value:
                yield value.span(value.lastindex)
                done = value.end()


def _candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """start, end, votes (0 no, 1 unsure, 2 yes) and features of everything that may be a credential."""
    values = list(_values(text))
    inside = lambda m: any(start < m.end() and m.start() < end for start, end in values)
    tokens = (m for m in TOKEN.finditer(text) if not inside(m)) if DIGIT.search(text) else ()
    for start, end, named in sorted([(s, e, True) for s, e in values] + [(*m.span(), False) for m in tokens]):
        token = text[start:end]
        letters, plain = sum(map(str.isalpha, token)), bool(PLAIN_WORD.fullmatch(token))
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
        shape = 2 if len(token) >= 16 and letters and turns >= 4 else 0 if plain or not letters or len(token) < 6 else 1
        gazetteer = 2 if token.startswith(KNOWN_STARTS) else 0 if HARMLESS.fullmatch(token) else 1
        around = 0 if not named else 1 if plain and GOES_ON.match(text, end) else 2
        yield start, end, (shape, gazetteer, around), (min(len(token) // 8, 4), min(turns // 2, 4), int(letters > 0))


#: Every combination of votes; those that no text holds count as this many candidates.
COMBINATIONS = np.array(list(product(range(3), repeat=3)))
UNSEEN = 1.0
#: How often each vote is taken to have been seen on false and on true candidates before any text is
#: read: a labeler says yes more often to true ones, but is often unsure.
BELIEF = ((2.0, 2.0, 0.5), (0.5, 2.0, 2.0))


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of "yes" for each of COMBINATIONS, by expectation-maximisation.

    Each labeler has its own rates of the three votes for true and for false candidates.
    """
    seen = np.zeros(len(COMBINATIONS))
    np.add.at(seen, patterns @ np.array([9, 3, 1]), counts)
    yes = np.clip(COMBINATIONS.mean(1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((2, len(COMBINATIONS)))
        for z, weight in enumerate((seen * (1 - yes), seen * yes)):
            log[z] += np.log(weight.sum() + 1)
            for votes in COMBINATIONS.T:
                rate = np.bincount(votes, weight, 3) + BELIEF[z]
                log[z] += np.log(rate / rate.sum())[votes]
        yes = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return yes


def _inputs(votes: np.ndarray, features: np.ndarray | None = None) -> np.ndarray:
    """One column for each vote and feature value, and a constant."""
    cast = [np.eye(3)[v] for v in votes.T]
    own = np.zeros((len(votes), 11))
    if features is not None:
        own = np.concatenate([np.eye(5)[features[:, 0]], np.eye(5)[features[:, 1]], features[:, 2:]], 1)
    return np.concatenate([*cast, own, np.ones((len(votes), 1))], 1)


def train(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier, learned from all texts of ``docs``.

    What reaches the driver is one count per combination of votes and features, at most 1,350.
    Without any candidate the classifier finds nothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(votes + features for _, _, votes, features in _candidates(text or ""))
        if seen:
            yield pd.DataFrame({"cell": [list(c) for c in seen], "n": list(seen.values())})

    cells = docs.select("text").mapInPandas(count, "cell array<int>, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    size = _inputs(COMBINATIONS).shape[1]
    weights = np.zeros(size)
    if not cells:
        weights[-1] = -10.0
        return weights
    table, n = np.array([c["cell"] for c in cells]), np.array([c["n"] for c in cells], float)
    likely = estimate_reliability(table[:, :3], n)
    x = np.concatenate([_inputs(table[:, :3], table[:, 3:]), _inputs(COMBINATIONS)])
    target = np.concatenate([likely[table[:, :3] @ np.array([9, 3, 1])], likely])
    n = np.concatenate([n, np.full(len(COMBINATIONS), UNSEEN)])
    # the features count where the votes leave something open
    penalty = np.concatenate([np.full(9, 0.01), np.full(size - 10, 10.0), [0.01]])
    for _ in range(50):  # Newton's method for logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (p - target)) + penalty * weights
        weights = weights - np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(penalty), slope).clip(-2, 2)
    return weights


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and the credentials outside them."""
    base, candidates = base_spans(text), list(_candidates(text))
    if not candidates:
        return base, []
    yes = _inputs(np.array([c[2] for c in candidates]), np.array([c[3] for c in candidates])) @ weights > 0
    free = lambda s, e: all(e <= start or end <= s for _, start, end in base)
    return base, [("secret", s, e) for (s, e, _, _), y in zip(candidates, yes) if y and free(s, e)]


def _said(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the number of spans of each pattern kind, the
    SHA-256 of their list, and the list of all spans (kind:start:end in characters, end exclusive).

    A NULL text counts as empty; texts without personal data have an empty list.
    """
    weights = train(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, more = find_spans(text or "", weights)
                kinds = [kind for kind, _, _ in base]
                digest = hashlib.sha256(_said(base).encode()).hexdigest()
                rows.append((*map(kinds.count, BASE_KINDS), digest, _said(base + more)))
            names = [*(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
            found = pd.DataFrame(rows, columns=names)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        find, f"doc_id long, {counts}, base_sha256 string, spans string"
    )


def masked(text: Column, weights: np.ndarray) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""

    def mask(text: str | None) -> str | None:
        out, done = [], 0
        base, more = find_spans(text or "", weights)
        for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
            if start >= done:
                out += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join(out) + text[done:] if done else text

    @F.pandas_udf("string")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype="object")

    return each(text)
