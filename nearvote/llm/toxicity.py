"""Score documents for toxicity by abusive terms, misspelled ones included.

The lexicon is learned from labelled documents: words, and stems that take many endings,
which hardly occur outside toxic texts.  An automaton that reads a word letter by letter
follows the lexicon's trie and its Levenshtein automaton at once, so a term is also found
with one letter wrong, missing or added.  Terms in quotation marks, or after words that
report speech, count separately from plain ones, and a small logistic model weighs both.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.llm.words import words_of
from nearvote.session import checkpoint_dir
from nearvote.sources.tables import table

#: Most labelled documents that the lexicon and the weights are learned from.
TRAINING_ROWS = 20_000
#: A term occurs in at least so many toxic documents, and in this share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.01
#: Share of a term's documents that must be toxic.
PURITY = 0.9
SHORTEST_STEM = 4
#: Letters from which on a whole word or a stem may hold an error.
FUZZY_WORD, FUZZY_STEM = 5, 8
MISSPELLED = 0.5
REMEMBERED_WORDS = 400_000
TOXIC = 0.3

REPORTING = frozenset("called calls quote quoted quotes said says slur term word wrote".split())
#: Words before a term in which a reporting word makes it a quotation.
WINDOW = 4
TOKEN = re.compile(r"\w+|[\"“”„«»]")
OPENING, CLOSING = "“„«", "”»"


@dataclass
class Lexicon:
    """Terms with whether they are stems, words near a term that clean texts use, and the model's weights."""

    terms: dict[str, bool] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    weights: tuple[float, float, float] = (-3.0, 0.0, 0.0)  # constant, plain terms, quoted terms

    def score(self, plain: float, quoted: float) -> float:
        a, b, c = self.weights
        return 1 / (1 + math.exp(-(a + b * math.log1p(plain) + c * math.log1p(quoted))))


class TermAutomaton:
    """How strongly a word matches a lexicon: 1 if exactly, MISSPELLED with one error, else 0.

    A state is the set of trie nodes that the letters so far can lead to, each with the
    errors made.  States and their transitions are made when first needed.  The first
    letter must be right.
    """

    def __init__(self, terms: dict[str, bool]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[bool, int] | None] = [None]  # is a stem, errors allowed
        self.errors = [0]  # most errors allowed below a node
        for term, stem in terms.items():
            allowed = int(len(term) >= (FUZZY_STEM if stem else FUZZY_WORD))
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.errors.append(0)
                node = self.children[node][letter]
                self.errors[node] = max(self.errors[node], allowed)
            self.ends[node] = (stem, allowed)
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        missing = {(n, 1) for node, e in state if e == 0 and node for n in self.children[node].values()}
        return frozenset((n, e) for n, e in state | missing if e <= self.errors[n])

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, e in state:
            if letter in self.children[node]:
                after.add((self.children[node][letter], e))
            if e == 0 and node:
                after.add((node, 1))
                after.update((n, 1) for n in self.children[node].values())
        return self._closed(after)

    def match(self, word: str) -> float:
        state, best = frozenset([(0, 0)]), 0.0
        for i, letter in enumerate(word):
            key = (state, letter)
            if key not in self.moves:
                self.moves[key] = self._step(state, letter)
            state = self.moves[key]
            if not state:
                break
            for node, e in state:
                end = self.ends[node]
                if end and e <= end[1] and (end[0] or i == len(word) - 1):
                    best = max(best, 1.0 if e == 0 else MISSPELLED)
            if best == 1.0:
                break
        return best


class _Matches(dict):
    """Strength by word; each distinct word runs through the automaton once."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.automaton, self.ordinary = TermAutomaton(lexicon.terms), lexicon.ordinary

    def __missing__(self, word: bytes) -> float:
        text = word.decode("utf-8", "replace")
        strength = self.automaton.match(text)
        if strength < 1 and text in self.ordinary:
            strength = 0.0
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = strength
        return strength


def weigh_terms(text: bytes, matches: _Matches) -> tuple[float, float]:
    """Strength of a text's plain and of its quoted terms."""
    if not any(map(matches.__getitem__, words_of(text))):
        return 0.0, 0.0
    plain = quoted = 0.0
    inside, reported = False, -1
    for i, token in enumerate(TOKEN.findall(text.decode("utf-8", "replace").lower())):
        if token in OPENING or token in CLOSING or token == '"':
            inside = token in OPENING or (token == '"' and not inside)
            continue
        if token in REPORTING:
            reported = i + WINDOW
        strength = matches[token.encode()]
        if strength:
            share = 0.6 * inside + 0.4 * (i <= reported)
            plain += strength * (1 - share)
            quoted += strength * share
    return plain, quoted


def _choose(counts: Iterable[tuple[str, int, int, int]], least: int) -> dict[str, bool]:
    """Terms from prefixes with their toxic and clean uses and the toxic uses as a whole word."""
    known = {p: (t, c, w) for p, t, c, w in counts}
    longer = defaultdict(list)
    for p in known:
        longer[p[:-1]].append(p)
    chosen: dict[str, bool] = {}
    for p in sorted(known, key=lambda p: (len(p), p)):
        t, c, _ = known[p]
        if t < least or t < PURITY * (t + c) or any(p.startswith(x) for x in chosen if chosen[x]):
            continue
        while nearly := [q for q in longer[p] if known[q][0] >= 0.97 * known[p][0]]:
            p = nearly[0]
        t, _, whole = known[p]
        chosen[p] = whole < 0.8 * t
    return chosen


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a weak pull of the slopes to zero."""
    design = np.column_stack([np.ones(len(x)), np.log1p(x)])
    pull = np.diag([1e-3, 0.1, 0.1])
    w = np.array([-2.0, 0.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + pull
        w -= np.clip(np.linalg.solve(hessian, design.T @ (p - y) + pull @ w), -2, 2)
    return tuple(w.tolist())


def learn(docs: DataFrame, labels: DataFrame, *, training_rows: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    At most `training_rows` labelled documents are read, chosen by a hash of their id.
    Near copies, told by their longest words, count once.  Without toxic documents the
    lexicon is empty and every score is low.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = [sorted(set(words_of(t.as_py())), key=lambda w: (-len(w), w)) for t in b.column(1)]
            keys = [b" ".join(w[:3]) for w in words]
            texts = [[w.decode("utf-8", "replace") for w in own] for own in words]
            yield pa.record_batch(
                [b.column(0), b.column(1), pa.array(keys, pa.binary()), pa.array(texts, pa.list_(pa.string()))],
                ["toxic", "text", "copy_key", "words"],
            )

    rows = docs.join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), F.col("text").cast("binary"))
    sample = rows.mapInArrow(split, "toxic int, text binary, copy_key binary, words array<string>")
    sample = sample.dropDuplicates(["copy_key"]).checkpoint()
    toxic_docs = sample.filter("toxic = 1").count()
    least = max(LEAST_DOCUMENTS, math.ceil(LEAST_SHARE * toxic_docs))

    used = sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
    used = used.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).filter(F.length("word") >= SHORTEST_STEM).checkpoint()
    first = F.substring("word", 1, SHORTEST_STEM)
    starts = used.groupBy(first.alias("first")).agg(F.sum("t").alias("all_t")).filter(F.col("all_t") >= least).select("first")
    stems = used.join(starts, first == F.col("first")).withColumn("n", F.explode(F.expr(f"sequence({SHORTEST_STEM}, length(word))")))
    stems = stems.groupBy(F.expr("substring(word, 1, n)").alias("stem")).agg(
        F.sum("t").alias("t"), F.sum("c").alias("c"), F.sum(F.when(F.col("n") == F.length("word"), F.col("t")).otherwise(0)).alias("whole")
    )
    frequent = stems.filter((F.col("t") >= least) & (F.col("t") >= PURITY * (F.col("t") + F.col("c")) * 0.9))
    lexicon = Lexicon(_choose(frequent.toArrow().to_pandas().itertuples(index=False, name=None), least))

    automaton = TermAutomaton(lexicon.terms)

    def misread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([0 < automaton.match(w.as_py()) < 1 for w in b.column(0)], pa.bool_()))

    near = used.filter("c > t").select("word").mapInArrow(misread, "word string")
    lexicon.ordinary = frozenset(r.word for r in near.collect())  # words of the sample one letter from a term

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _Matches(lexicon)
        for b in batches:
            found = np.array([weigh_terms(t.as_py() or b"", matches) for t in b.column(1)]).reshape(-1, 2)
            yield pa.record_batch([b.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], ["toxic", "plain", "quoted"])

    seen = sample.select("toxic", "text").mapInArrow(weigh, "toxic int, plain double, quoted double").toArrow().to_pandas()
    if toxic_docs:
        lexicon.weights = _fit(seen[["plain", "quoted"]].to_numpy(), seen["toxic"].to_numpy())
    return lexicon


def toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows of `docs` with a `toxicity` from 0 to 1, in place of any column of that name.

    Null and empty texts hold no terms and get the lowest score.
    """

    def run(batches: Iterator[tuple[pa.Array]]) -> Iterator[pa.Array]:
        matches = _Matches(lexicon)
        for texts in batches:
            yield pa.array([lexicon.score(*weigh_terms(t.as_py() or b"", matches)) for t in texts], pa.float64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("toxicity", F.arrow_udf(run, "double")(F.col(text_col).cast("binary")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring accuracy: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned_lexicon(spark: SparkSession, tables: str) -> Lexicon:
    """The lexicon of the labelled documents that aren't held out."""
    labels = table(spark, tables, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return learn(table(spark, tables, "documents").select("doc_id", "text"), labels)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity and whether it counts as toxic."""
    scored = toxicity(table(spark, tables, "documents").select("doc_id", "text"), learned_lexicon(spark, tables))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )
