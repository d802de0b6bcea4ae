"""Personal data in texts, labelled consistently across each document.

Whatever is an e-mail address, an IP address, a card number or a telephone
number by its form alone is reported as such. A skip-chain conditional random
field finds the rest: a telephone number that runs into the next figure, the
user name of an address, a number repeated without its prefix, a surname
after its title was dropped. Its nodes are the words that could be personal
data. Neighbours are linked, and so are distant words that repeat each other;
loopy message passing then settles the labels of a document together.

The weights are fitted to the corpus itself. What is certain by its form
labels the words of all documents, and the pseudo-likelihood of those labels
needs nothing but counts of how forms, cues and neighbouring labels meet.
Weights that the corpus says nothing about keep their prior values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.tables import stored
from fleetcross.llm.textblocks import slices

KINDS = ("email", "ip", "card", "phone", "name")
LABELS = len(KINDS) + 1  # 0 is none; the others are one up
NONE, EMAIL, IP, CARD, PHONE, NAME = range(LABELS)

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_WORD = re.compile(r"""[^\s,;:!?"'<>\[\]{}=|]+""")
_CAPITAL = re.compile(r"[A-ZÀ-Þ][a-zß-ÿ]+(?:-[A-ZÀ-Þ][a-zß-ÿ]+)?")
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora"
CUES = {
    EMAIL: "mail email e-mail correo courriel",
    IP: "ip host server",
    CARD: "card visa mastercard karte carte tarjeta",
    PHONE: "phone telephone tel mobile fax call telefon téléphone teléfono",
    NAME: TITLES.lower(),
}
_CUE_OF = {word: label for label, line in CUES.items() for word in line.split()}
# Texts without any of these hold no node.
_ANY = rf"[0-9@]|\b(?:{'|'.join(TITLES.split())})\b"

# Forms of a word, one for each word, with the label that each speaks for and how strongly.
FORMS = {
    "address": (EMAIL, 6.0), "four parts": (IP, 6.0), "card check": (CARD, 6.0), "failed card check": (NONE, 2.0), "plus": (PHONE, 4.0),
    "brackets": (PHONE, 2.0), "hyphens": (PHONE, 1.0), "few digits": (NONE, 1.0), "digits": (NONE, 1.0), "mixed": (NONE, 1.0), "capital": (NONE, 1.0), "word": (NONE, 1.0),
}
_FORM = {name: i for i, name in enumerate(FORMS)}
PRIOR_WEIGHT = 10.0  # how many words it takes to move a weight by about one
ROUNDS = 10
LEAST_DIGITS = {PHONE: 7, CARD: 13}


def _emails(text: str) -> list[tuple[int, int]]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        if domain:
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", max(last, at + 1))
    return found


def passes_card_check(digits: str) -> bool:
    """13 to 19 digits whose weighted sum ends in 0."""
    if not 13 <= len(digits) <= 19:
        return False
    return sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(x.isascii() and x.isdigit() and len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in parts)


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def certain(text: str) -> list[tuple[int, int, int]]:
    """(label, start, end) of what its form alone shows to be personal data, by label, then start."""
    found = [(EMAIL, *x) for x in _emails(text)]
    found += [(IP, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(CARD, *m.span()) for m in _CARD.finditer(text) if passes_card_check(_digits(m[0]))]
    return found + [(PHONE, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _form(word: str) -> str:
    digits = _digits(word)
    if "@" in word:
        return "address"
    if not digits:
        return "capital" if _CAPITAL.fullmatch(word) else "word"
    if _is_ip(word):
        return "four parts"
    if any(x.isalpha() for x in word):
        return "mixed"
    if len(digits) >= 13:
        return "card check" if passes_card_check(digits) else "failed card check"
    if word[0] == "+":
        return "plus"
    if word[0] == "(":
        return "brackets"
    return "hyphens" if "-" in word[1:-1] else "few digits" if len(digits) < 5 else "digits"


def _key(word: str) -> str:
    """What a word has in common with those that repeat it: the user name of an address, the last seven digits of a number."""
    digits = _digits(word)
    if len(digits) >= 7 and not any(x.isalpha() for x in word):
        return digits[-7:]
    return word.partition("@")[0].lower()


def nodes(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """The words that could be personal data, in order.

    ``label`` is that of ``known`` spans, 0 elsewhere and null where the form
    does not tell; ``follows`` says that the word before is a node too, and
    ``same`` is the last node with the same key.
    """
    words = [(m[0].rstrip("."), m.start()) for m in _WORD.finditer(text)]
    users = {_key(text[a:b]) for label, a, b in known if label == EMAIL}
    named, after = set(), False
    for word, _ in words:
        after = bool(after and _CAPITAL.fullmatch(word))
        if after:
            named.add(word.lower())
        after = after or word in TITLES.split()
    spans, unsure = sorted((a, b, label) for label, a, b in known), [m.span() for m in _PHONE.finditer(text)]
    found, last_of, before, at, at_unsure = [], {}, -2, 0, 0
    for i, (word, start) in enumerate(words):
        key, end = _key(word), start + len(word)
        name = key in named and bool(_CAPITAL.fullmatch(word))
        if not (name or key in users or "@" in word or _DIGIT.search(word)):
            continue
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        while at_unsure < len(unsure) and unsure[at_unsure][1] <= start:
            at_unsure += 1
        label: int | None = NONE
        if at < len(spans) and spans[at][0] < end:
            label = spans[at][2]
        elif name or key in users or (at_unsure < len(unsure) and unsure[at_unsure][0] < end):
            label = None
        same = last_of.get(key, -1) if len(key) >= 4 else -1
        if same >= 0 and label == NONE and found[same]["label"] != NONE:
            label = None
        cue = _CUE_OF.get(words[i - 1][0].lower(), 0) if i else 0
        last_of[key] = len(found)
        found.append({"start": start, "end": end, "digits": len(_digits(word)), "form": _FORM[_form(word)], "cue": cue, "label": label, "follows": before == i - 1, "same": same})
        before = i
    return found


_SPANS = pa.list_(pa.struct([("label", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
_NODE = {"start": "long", "end": "long", "digits": "int", "form": "int", "cue": "int", "label": "int", "follows": "boolean", "same": "int"}
_NODES = pa.list_(pa.struct([(name, {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}[kind]) for name, kind in _NODE.items()]))
_SPANS_SQL = "array<struct<label:int,start:bigint,end:bigint>>"
_NODES_SQL = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in _NODE.items())}>>"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        texts = batch.column("text")
        likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
        known, found = [], []
        for i, some in enumerate(likely):
            text = texts[i].as_py() if some else ""
            known.append(certain(text))
            found.append(nodes(text, known[-1]))
        spans = [[dict(zip(("label", "start", "end"), x, strict=True)) for x in row] for row in known]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS), pa.array(found, _NODES)], ["doc_id", "certain", "nodes"])


class Graph:
    """The nodes of a batch of documents as flat arrays, with links to the node before and to the last one alike."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        column = batch.column("nodes")
        flat, begins = column.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.owner = np.repeat(np.arange(batch.num_rows), np.diff(begins))
        fields = {name: flat.field(i) for i, name in enumerate(_NODE)}
        fields["label"] = pc.fill_null(fields["label"], -1)
        for name, values in fields.items():
            setattr(self, name, values.to_numpy(zero_copy_only=False))
        at = np.arange(len(self.owner))
        self.before = np.where(self.follows, at - 1, -1)
        self.alike = np.where(self.same >= 0, self.same + begins[self.owner], -1)


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each form, cue, label and labels of linked nodes meet; -1 where there is no such node or label."""
    names = ["form", "cue", "label", "before", "after", "alike", "alike_after"]
    for batch in batches:
        graph = Graph(batch)
        columns = [graph.form, graph.cue, graph.label]
        for links in (graph.before, graph.alike):
            linked, following = np.full((2, len(graph.label)), -1)
            some = links >= 0
            linked[some] = graph.label[links[some]]
            following[links[some]] = graph.label[some]
            columns += [linked, following]
        rows = np.stack(columns, 1)[graph.label >= 0].astype(np.int64)
        rows, counts = np.unique(rows, axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows.T), pa.array(counts)], [*names, "n"])


class Weights:
    """Log potentials: ``form`` and ``cue`` by label, ``chain`` of neighbours and ``skip`` of words alike by both labels."""

    def __init__(self) -> None:
        self.form, self.cue = np.zeros((len(FORMS), LABELS)), np.zeros((LABELS, LABELS))
        for i, (label, weight) in enumerate(FORMS.values()):
            self.form[i, label] = weight
        self.cue[1:, 1:] = 2 * np.eye(LABELS - 1)
        self.cue[NAME, NAME] = 4
        self.chain = np.diag([0.0, 0, 0, 0, 2, 2])
        self.skip = np.diag([0.0, 3, 3, 3, 3, 3])

    def fit(self, rows: np.ndarray, steps: int = 300) -> Weights:
        """Raise the pseudo-likelihood of the counted labels ``rows`` by ascent from the prior values."""
        if not len(rows):
            return self
        form, cue, label, *linked, n = rows.T
        parts = [self.form, self.cue, self.chain, self.skip]
        prior, pace = [x.copy() for x in parts], [np.full_like(x, PRIOR_WEIGHT) for x in parts]
        wanted = np.eye(LABELS)[label]
        # A link is one potential, seen from either of its ends.
        ends = [(2, linked[0], False), (2, linked[1], True), (3, linked[2], False), (3, linked[3], True)]
        for _ in range(steps):
            score = self.form[form] + self.cue[cue]
            for part, other, first in ends:
                table = parts[part].T if first else parts[part]
                score = score + np.where(other[:, None] >= 0, table[other], 0)
            score = np.exp(score - score.max(1, keepdims=True))
            error = n[:, None] * (wanted - score / score.sum(1, keepdims=True))
            slopes = [-PRIOR_WEIGHT * (x - y) for x, y in zip(parts, prior, strict=True)]
            np.add.at(slopes[0], form, error)
            np.add.at(slopes[1], cue, error)
            for part, other, first in ends:
                some = other >= 0
                np.add.at(slopes[part].T if first else slopes[part], other[some], error[some])
            for x, slope, seen in zip(parts, slopes, pace, strict=True):
                seen += slope**2
                x += 0.5 * slope / np.sqrt(seen)
        self.skip[:] = (self.skip + self.skip.T) / 2
        return self


def marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """The probability of each label of each node after message passing; labels that are known stay."""
    own = weights.form[graph.form] + weights.cue[graph.cue]
    own = np.where(graph.label[:, None] > 0, np.where(np.eye(LABELS)[graph.label] > 0, 0.0, -50.0), own)
    source, target, tables = [], [], []
    for links, table in ((graph.before, weights.chain), (graph.alike, weights.skip)):
        later = np.flatnonzero(links >= 0)
        source += [links[later], later]
        target += [later, links[later]]
        tables += [np.broadcast_to(x, (len(later), LABELS, LABELS)) for x in (table, table.T)]
    counts = [len(x) for x in source]
    source, target, tables = map(np.concatenate, (source, target, tables))
    starts = np.cumsum([0, *counts])
    back = np.concatenate([np.arange(starts[k ^ 1], starts[k ^ 1] + counts[k]) for k in range(4)])
    sent = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        said = (belief[source] - sent[back])[:, :, None] + tables
        most = said.max(1)
        said = most + np.log(np.exp(said - most[:, None]).sum(1))
        sent = (sent + said - said.max(1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, target, sent)
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def _label(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        graph = Graph(batch)
        chance = marginals(graph, weights)
        labels = np.where(graph.label > 0, NONE, chance.argmax(1))
        # Neighbours with one label are one span.
        begin = np.flatnonzero((labels > 0) & ~((graph.before >= 0) & (np.roll(labels, 1) == labels)))
        run = np.searchsorted(begin, np.flatnonzero(labels > 0), "right") - 1
        digits, ends = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        np.add.at(digits, run, graph.digits[labels > 0])
        np.maximum.at(ends, run, graph.end[labels > 0])
        more: list[list] = [[] for _ in range(batch.num_rows)]
        for first, end, many in zip(begin, ends, digits, strict=True):
            label = int(labels[first])
            if many >= LEAST_DIGITS.get(label, 0):
                more[graph.owner[first]].append({"label": label, "start": int(graph.start[first]), "end": int(end)})
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("certain"), pa.array(more, _SPANS)], ["doc_id", "certain", "linked"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs(doc_id, text)``: ``doc_id, certain, linked``.

    Both are arrays of (label, start, end); labels count ``KINDS`` from 1,
    places are code points and ends exclusive. ``certain`` holds what is
    personal data by its form, ordered by label and start; ``linked`` what the
    random field adds, which never overlaps it. A null or empty text has none.
    Rows are labelled one by one, so repeated rows get equal spans; a null
    doc_id stays null.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(rows.mapInArrow(_search, f"doc_id long, certain {_SPANS_SQL}, nodes {_NODES_SQL}"), "personal_data")
    names = ["form", "cue", "label", "before", "after", "alike", "alike_after"]
    counts = found.where(F.size("nodes") > 0).select("nodes").mapInArrow(_count_labels, ", ".join(f"{x} long" for x in (*names, "n")))
    # As many rows as forms, cues and labels meet, whatever the number of documents.
    rows = counts.groupBy(*names).agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
    weights = Weights().fit(rows)
    return found.mapInArrow(lambda b: _label(b, weights), f"doc_id long, certain {_SPANS_SQL}, linked {_SPANS_SQL}")
