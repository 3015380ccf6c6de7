"""Personal data in texts: exact patterns extended by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  A random field over the number- and address-like tokens of a
document then finds mentions that the patterns miss.  Neighbouring tokens
share a chain potential; distant tokens that are equal or nearly equal share
a skip potential, so a number recognised once is also found where it is
written without its prefix or cut short.  Loopy belief propagation makes the
labels of all linked tokens agree.

The potentials are learned from the documents themselves: see
``fit_potentials``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, base: boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A digit run is entered at its first digit only, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn checksum."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each @ outwards.

    The part before the @ is the whole run of allowed characters back to the
    previous match, which is what a leftmost search finds.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and not _NOT_LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every pattern match that passes its check, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match.group()) if match.end() - match.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


# --- skip-chain random field -----------------------------------------------------

# A mention: a run of digits with separators, or an address-like run around an @.
_MENTION = re.compile(r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,255}|\(?[0-9](?:[ ().-]{0,2}[0-9])*+")
_RUN = re.compile(r"[^ ]+")  # numbers that stand side by side
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6}")
_LOCAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}")
_MIN_DIGITS = 7
_CARD_DIGITS = range(13, 20)
_TAIL_DIGITS = 7
_EVIDENCE = 6.0  # log-odds of a pattern match
_PRIOR = 1.5  # log-odds against personal data without other evidence: sets precision against recall
_START_WEIGHT = 20  # mentions and links that the starting potentials count for when others are learned
_ROUNDS = 12


class Potentials(NamedTuple):
    """Weights of the field; the defaults are where learning starts."""

    card: float = 3.0  # log-odds of a number with the length and checksum of a card
    phone: float = 3.0  # log-odds of a number written like a local phone number
    chain: float = 0.1  # agreement of neighbouring mentions
    equal: float = 4.0  # agreement of distant equal mentions
    similar: float = 3.0  # agreement of distant similar mentions


def _mentions(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Nodes of the field in order: (start, end, kind number or -1); pattern matches are nodes as they are."""
    nodes = [(start, end, kind) for start, kind, end in base]
    covered, k = sorted((start, end) for start, _, end in base), 0
    for match in _MENTION.finditer(text):
        while k < len(covered) and covered[k][1] <= match.start():
            k += 1
        if k < len(covered) and covered[k][0] < match.end():
            continue
        whole = "@" in match.group() or len(_digits(match.group())) <= _CARD_DIGITS[-1]
        for part in [match] if whole else _RUN.finditer(text, match.start(), match.end()):
            if "@" in part.group() or len(_digits(part.group())) >= _MIN_DIGITS:
                nodes.append((part.start(), part.end(), -1))
    return sorted(nodes)


def _links(surfaces: list[str]) -> list[tuple[int, int, str]]:
    """Skip edges: each mention is tied to the latest earlier one that is equal, and that is similar.

    Similar means the same last digits, or the same name before the @.  One
    edge per mention and key keeps the graph linear in the text.
    """
    edges, latest = [], {}
    for node, surface in enumerate(surfaces):
        is_address = "@" in surface
        full = surface.lower() if is_address else _digits(surface)
        near = full.split("@")[0] if is_address else full[-_TAIL_DIGITS:]
        for key, link in ((("=", full), "equal"), (("~", is_address, near), "similar")):
            if key in latest and latest[key] != node and not (edges and edges[-1][:2] == (latest[key], node)):
                edges.append((latest[key], node, link))
            latest[key] = node
    return edges


def propagate(unary: np.ndarray, edges: list[tuple[int, int, float]], rounds: int = _ROUNDS) -> np.ndarray:
    """Beliefs of a pairwise field by loopy sum-product message passing.

    ``unary``: log-potentials, one row per node.  An edge (a, b, w) adds w
    where both ends carry the same label.
    """
    if edges:
        a, b, w = (np.array(column) for column in zip(*edges))
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        back = np.concatenate((np.arange(len(a)) + len(a), np.arange(len(a))))
        gain = np.expm1(np.concatenate((w, w)))[:, None]
        messages = np.zeros((len(source), unary.shape[1]))
        for _ in range(rounds):
            total = unary.copy()
            np.add.at(total, target, messages)
            cavity = total[source] - messages[back]
            cavity = np.exp(cavity - cavity.max(1, keepdims=True))
            fresh = np.log(cavity.sum(1, keepdims=True) + gain * cavity)
            messages = 0.5 * messages + 0.5 * (fresh - fresh.mean(1, keepdims=True))
        unary = unary.copy()
        np.add.at(unary, target, messages)
    belief = np.exp(unary - unary.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def _form(surface: str) -> str | None:
    """The kind whose form a number has, if any."""
    digits = _digits(surface)
    if len(digits) in _CARD_DIGITS and luhn(digits):
        return "card"
    return "phone" if _LOCAL_PHONE.search(surface) else None


def _label(text: str, nodes: list[tuple[int, int, int]], potentials: Potentials):
    """Form and label (0: not personal, else 1 + kind number) of every mention, and the links between them."""
    surfaces = [text[start:end] for start, end, _ in nodes]
    forms = [_form(surface) for surface in surfaces]
    links = _links(surfaces) + [(k, k + 1, "chain") for k in range(len(nodes) - 1)]
    unary = np.zeros((len(nodes), 1 + len(KINDS)))
    unary[:, 0] = _PRIOR
    for k, ((_, _, kind), form) in enumerate(zip(nodes, forms)):
        if kind >= 0:
            unary[k, 1 + kind] = _EVIDENCE + _PRIOR
        elif form:
            unary[k, 1 + KINDS.index(form)] = getattr(potentials, form)
    labels = propagate(unary, [(a, b, getattr(potentials, link)) for a, b, link in links]).argmax(1)
    return forms, labels, links


def find_personal_data(text: str, potentials: Potentials = Potentials()) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, from a pattern) of all personal data in a text, in order."""
    base = base_spans(text)
    if not base and not _NUMBER.search(text):
        return []
    nodes = _mentions(text, base)
    spans = [(start, kind, end, True) for start, kind, end in base]
    if len(nodes) > len(base):
        _, labels, _ = _label(text, nodes, potentials)
        spans += [(s, int(label) - 1, e, False) for (s, e, kind), label in zip(nodes, labels) if kind < 0 and label]
    return sorted(spans)


def _count_evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often mentions of a form are of its kind, and linked mentions of the same kind."""
    seen: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for text in batch["text"]:
            base = base_spans(text)
            if not base and not _NUMBER.search(text):
                continue
            nodes = _mentions(text, base)
            if not nodes:
                continue
            forms, labels, links = _label(text, nodes, Potentials())
            seen.update((form, bool(label == 1 + KINDS.index(form))) for form, label in zip(forms, labels) if form)
            seen.update((link, bool(labels[a] == labels[b])) for a, b, link in links if labels[a] or labels[b])
    yield pd.DataFrame([(name, holds, n) for (name, holds), n in seen.items()], columns=["name", "holds", "n"])


def fit_potentials(docs: DataFrame, text_col: str = "text") -> Potentials:
    """Potentials learned from all documents, without labels.

    The field with its starting potentials labels every mention; what the
    patterns recognise is given.  Each potential is then set by how often it
    holds under these labels (one step of expectation maximisation, piece by
    piece).  Links only ever tie labels together: one that mostly fails gets
    weight 0, so that a list of numbers does not speak against its members.
    The starting values count like ``_START_WEIGHT`` observations, so
    documents without personal data leave them as they are.
    """
    counted = (
        docs.select(F.col(text_col).alias("text"))
        .where("text is not null")
        .mapInPandas(_count_evidence, "name string, holds boolean, n long")
        .groupBy("name", "holds")
        .agg(F.sum("n").alias("n"))
    )
    seen = {(row["name"], row["holds"]): row["n"] for row in counted.collect()}

    def learned(name: str, start: float) -> float:
        # The log-odds that the potential alone stands for, against the prior or against all other labels.
        shift = _PRIOR if name in KINDS else np.log(len(KINDS))
        share = 1 / (1 + np.exp(shift - start))
        holds = seen.get((name, True), 0) + _START_WEIGHT * share
        fails = seen.get((name, False), 0) + _START_WEIGHT * (1 - share)
        weight = float(np.log(holds / fails) + shift)
        return weight if name in KINDS else max(0.0, weight)

    return Potentials(**{name: learned(name, start) for name, start in Potentials()._asdict().items()})


def personal_data(text: str | Column, potentials: Potentials = Potentials()) -> Column:
    """All personal data of a string column: kind, start and end character, and whether a pattern matched.

    Spans are ordered by start, then kind (e-mail, ip, card, phone); ends are
    exclusive.  NULL and empty texts have none.
    """

    @F.pandas_udf(SPANS)
    def spans(batch: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in find_personal_data(t or "", potentials)]
                for t in batch
            ],
            dtype=object,
        )

    return spans(F.col(text) if isinstance(text, str) else text)


def redact(text: str | Column, potentials: Potentials = Potentials()) -> Column:
    """The text with every piece of personal data replaced by its kind in angle brackets; NULL stays NULL."""

    @F.pandas_udf("string")
    def redacted(batch: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _redacted(t, potentials) for t in batch], dtype=object)

    return redacted(F.col(text) if isinstance(text, str) else text)


def _redacted(text: str, potentials: Potentials) -> str:
    by_start: dict[int, tuple[int, int]] = {}
    for start, kind, end, _ in find_personal_data(text, potentials):
        by_start[start] = max(by_start.get(start, (0, 0)), (end, kind))
    parts, at = [], 0
    for start, (end, kind) in sorted(by_start.items()):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]
