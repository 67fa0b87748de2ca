"""Score texts with a word-pair language model learned from the corpus itself.

The model is a weighted automaton.  Each word is a state, and a pair of words that occurs
in training is an arc from the first to the second.  Where there is no arc, the failure
arc of the state leads to the root, whose arcs are the single words.  A text is read once
from left to right: the state after a word is that word, so its log-probabilities add up.

The automaton grows with the corpus and is never in one place.  Documents are dealt out in
batches.  Each batch sends the words and pairs that it uses, with its own training counts,
to the tasks that own their first word.  These sum the counts over all batches and answer
with the totals of just those words and pairs, in the order in which they came.  The pairs
of a frequent word would be too many for one task.  They are dealt out by both words, and
how many there are is counted beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from nearvote.sources.tables import table

#: Bytes of text that one batch holds on average.
BATCH_BYTES = 16 << 20
#: A word that occurs more often than once in so many bytes of a batch's size is frequent.
FREQUENT_BYTES = 16
#: Words counted at once in a scan.
COUNTED_WORDS = 1_500_000
#: Bytes of a second word's hash that tell pairs with the same first word apart.  Among a
#: million such pairs, one in a million shares them with another.
SECOND_BYTES = 5
#: Taken from each pair's count and given to pairs that training didn't have.
DISCOUNT = 0.75
#: Added to each word's count.
SMOOTHING = 0.1
# No word holds white space, so these two can't be the hash input of a word.
START = xxh3_64_intdigest(b" start")
END = xxh3_64_intdigest(b" end")
MIX = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text in lower case, and one for its end."""
    words = (text or b"").lower().split()
    out = np.empty(len(words) + 1, "<u8")
    out[:-1] = np.fromiter(map(xxh3_64_intdigest, words), "<u8", len(words))
    out[-1] = END
    return out


def scan(batches: Iterator[pa.RecordBatch], counted: Callable[[list[np.ndarray], np.ndarray], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What `counted` makes of the token hashes of some texts at a time and whether each text has `training`."""
    held, training, size = [], [], 0
    for b in batches:
        for text, trains in zip(b["text"], b["training"].to_pylist()):
            held.append(token_hashes(text.as_py()))
            training.append(trains)
            size += len(held[-1])
            if size >= COUNTED_WORDS:
                yield counted(held, np.array(training))
                held, training, size = [], [], 0
    if held:
        yield counted(held, np.array(training))


def corpus_size(rows: DataFrame, most: int) -> tuple[int, int, np.ndarray]:
    """All tokens and all different tokens of the rows with `training`, and the states that begin over `most` pairs in all rows."""

    def counted(held: list[np.ndarray], training: np.ndarray) -> pa.RecordBatch:
        token, at, seen = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        n = np.bincount(at, np.repeat(training, [len(t) for t in held])).astype(np.int64)
        return pa.record_batch([pa.array(token.view("<i8")), pa.array(n), pa.array(seen)], ["token", "n", "seen"])

    found = rows.select("text", "training").mapInArrow(lambda batches: scan(batches, counted), "token bigint, n bigint, seen bigint")
    counts = found.groupBy("token").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    total = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds"),
        F.collect_list(F.when(F.col("seen") > most, F.col("token"))).alias("frequent"),
    ).first()
    frequent = np.array(total.frequent, "<i8").view("<u8")
    frequent[frequent == END] = START  # a text has one of each, and no pair begins with its end
    return total.tokens, total.kinds, np.sort(frequent)


def count_arcs(rows: DataFrame, states: np.ndarray) -> np.ndarray:
    """For each of the sorted `states`, the different pairs that begin with it in the rows with `training`."""

    def counted(held: list[np.ndarray], training: np.ndarray) -> pa.RecordBatch:
        second = np.concatenate(held)
        first = np.roll(second, 1)
        first[np.cumsum([0, *map(len, held[:-1])])] = START
        ours = np.isin(first, states)
        state, at = np.searchsorted(states, first[ours]), np.unique(second[ours], return_inverse=True)
        pairs = np.unique(state * len(at[0]) + at[1])
        return pa.record_batch([pa.array(pairs // max(len(at[0]), 1)), pa.array(at[0][pairs % max(len(at[0]), 1)].view("<i8"))], ["state", "next"])

    arcs = np.zeros(len(states))
    if len(states):
        pairs = rows.filter("training").select("text", "training").mapInArrow(lambda batches: scan(batches, counted), "state bigint, next bigint")
        for r in pairs.distinct().groupBy("state").agg(F.count("*").alias("n")).collect():
            arcs[r.state] = r.n
    return arcs


def arc_weight(uses: np.ndarray, first_uses: np.ndarray) -> np.ndarray:
    """The discounted share of a first word's uses that each pair has."""
    return np.maximum(uses - DISCOUNT, 0) / np.maximum(first_uses, 1)


class Batch:
    """The words and word pairs of a batch of texts, each listed by the task that owns its first word.

    The pairs that begin with one of the `frequent` states are listed under parts of it,
    which have owners of their own.
    """

    def __init__(self, texts: pa.ChunkedArray, owners: int, frequent: np.ndarray):
        tokens = [token_hashes(t.as_py()) for t in texts]
        self.lengths = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.words, at = np.unique(np.append(np.concatenate(tokens), np.uint64(START)), return_inverse=True)
        self.tails = self.words.view(np.uint8).reshape(-1, 8)[:, :SECOND_BYTES]
        self.word, start = at[:-1], at[-1]
        self.state = np.roll(self.word, 1)
        self.state[self.begins] = start
        kinds = len(self.words)
        pairs, self.pair = np.unique(self.state * kinds + self.word, return_inverse=True)
        self.first, self.second = pairs // kinds, pairs % kinds
        split = np.isin(self.words, frequent)[self.first]
        parts, part = np.unique((self.words[self.first] + self.words[self.second] % np.uint64(owners))[split] * MIX, return_inverse=True)
        self.listed, self.under = np.append(self.words, parts), self.first.copy()
        self.under[split] = kinds + part
        owner = (self.listed % np.uint64(owners)).astype(np.int64)
        self.word_order = np.argsort(owner, kind="stable")
        self.pair_order = np.lexsort((self.under, owner[self.under]))
        edges = np.arange(owners + 1)
        self.word_edges = np.searchsorted(owner[self.word_order], edges)
        self.pair_edges = np.searchsorted(owner[self.under][self.pair_order], edges)

    def messages(self, batch: int, training: np.ndarray) -> pa.Table:
        """For each owner: words with their counts and numbers of pairs, and the pairs' second words and counts."""
        counted = np.repeat(training, self.lengths).astype(float)
        words = np.bincount(self.word, counted, len(self.listed))
        words[self.state[self.begins[0]]] = training.sum()  # the state before a text's first word
        pairs = np.bincount(self.pair, counted, len(self.first))
        fan_out = np.bincount(self.under, minlength=len(self.listed))
        rows = []
        for owner in np.flatnonzero(np.diff(self.word_edges)).tolist():
            w = self.word_order[self.word_edges[owner]:self.word_edges[owner + 1]]
            p = self.pair_order[self.pair_edges[owner]:self.pair_edges[owner + 1]]
            rows.append((owner, batch, self.listed[w].tobytes(), words[w].astype("<u4").tobytes(),
                         fan_out[w].astype("<u4").tobytes(), self.tails[self.second[p]].tobytes(), pairs[p].astype("<u4").tobytes()))
        return pa.table([pa.array(c) for c in zip(*rows)], MESSAGE.names).cast(MESSAGE)

    def weights(self, answers: pa.Table, frequent: np.ndarray, arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's count and failure weight and each pair's arc weight, from the owners' answers and the `arcs` of frequent states."""
        count, failure, uses = np.zeros(len(self.listed)), np.zeros(len(self.listed)), np.zeros(len(self.first))
        for owner, counts, failures, pairs in zip(*(answers[c].to_pylist() for c in ("owner", "counts", "failures", "pairs"))):
            w = self.word_order[self.word_edges[owner]:self.word_edges[owner + 1]]
            count[w], failure[w] = np.frombuffer(counts, "<u8"), np.frombuffer(failures, "<f4")
            uses[self.pair_order[self.pair_edges[owner]:self.pair_edges[owner + 1]]] = np.frombuffer(pairs, "<u4")
        _, at, known = np.intersect1d(self.words, frequent, return_indices=True)
        failure[at] = np.where(count[at] > 0, DISCOUNT * arcs[known] / np.maximum(count[at], 1), 1)
        return count, failure, arc_weight(uses, count[self.first])


MESSAGE = pa.schema(
    [("owner", pa.int64()), ("batch", pa.int64())] + [(c, pa.binary()) for c in ("words", "word_counts", "fan_outs", "seconds", "pair_counts")]
)
MESSAGE_DDL = "owner bigint, batch bigint, words binary, word_counts binary, fan_outs binary, seconds binary, pair_counts binary"
ANSWER_DDL = "owner bigint, batch bigint, counts binary, failures binary, pairs binary"


def weigh(messages: pa.Table) -> pa.Table:
    """Sum the counts of all batches for one owner's words and answer each batch."""

    def joined(column: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.frombuffer(x, kind) for x in messages[column].to_pylist()]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    words, word_edges = joined("words", "<u8")
    pair_counts, pair_edges = joined("pair_counts", "<u4")
    seconds = np.zeros((len(pair_counts), 8), np.uint8)
    seconds[:, :SECOND_BYTES] = joined("seconds", np.uint8)[0].reshape(-1, SECOND_BYTES)
    kinds, word = np.unique(words, return_inverse=True)
    count = np.bincount(word, joined("word_counts", "<u4")[0], len(kinds))
    first = np.repeat(word, joined("fan_outs", "<u4")[0])
    keys = seconds.view("<u8")[:, 0] ^ ((first + 1).astype(np.uint64) * MIX)
    _, one, pair = np.unique(keys, return_index=True, return_inverse=True)
    uses = np.bincount(pair, pair_counts, len(one))
    failure = 1 - np.bincount(first[one], arc_weight(uses, count[first[one]]), len(kinds))
    out = []
    for i, (owner, batch) in enumerate(zip(messages["owner"].to_pylist(), messages["batch"].to_pylist())):
        w, p = word[word_edges[i]:word_edges[i + 1]], pair[pair_edges[i]:pair_edges[i + 1]]
        out.append((owner, batch, count[w].astype("<u8").tobytes(), failure[w].astype("<f4").tobytes(), uses[p].astype("<u4").tobytes()))
    return pa.table([pa.array(c) for c in zip(*out)], ["owner", "batch", "counts", "failures", "pairs"])


def score_texts(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `training`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

    Tokens are words and one end for each text; null texts count as empty.  `base_score` is
    the log10 probability under single words alone and `score` that under the automaton,
    both learned from the rows for which `training` holds.  Without any such row each
    token has probability 1.  Null and repeated ids are kept; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, math.ceil(size / BATCH_BYTES))
    tokens, kinds, frequent = corpus_size(rows, BATCH_BYTES // FREQUENT_BYTES)
    arcs = count_arcs(rows, frequent)
    spread = tokens + SMOOTHING * (kinds + 1)

    def send(key: tuple, group: pa.Table) -> pa.Table:
        return Batch(group["text"], batches, frequent).messages(key[0].as_py(), group["training"].to_numpy().astype(bool))

    def read(group: pa.Table, answers: pa.Table) -> pa.Table:
        batch = Batch(group["text"], batches, frequent)
        count, failure, arc = batch.weights(answers, frequent, arcs)
        single = (count[batch.word] + SMOOTHING) / spread
        step = arc[batch.pair] + failure[batch.state] * single
        total = [np.add.reduceat(x, batch.begins) for x in (np.log10(single), np.log10(step), (count[batch.word] > 0).astype(np.int64))]
        return pa.table(
            {
                "doc_id": group["doc_id"], "training": group["training"], "n_tokens": pa.array(batch.lengths, pa.int64()),
                "n_known": pa.array(total[2]), "train_tokens": pa.array(np.full(len(batch.lengths), tokens)),
                "base_score": pa.array(total[0]), "score": pa.array(total[1]),
            }
        )

    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches))
    dealt = rows.withColumn("batch", number).repartition(batches, "batch")
    answers = dealt.groupBy("batch").applyInArrow(send, MESSAGE_DDL).groupBy("owner").applyInArrow(weigh, ANSWER_DDL)
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        read, "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probabilities of all documents; a tenth of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(table(spark, tables, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
