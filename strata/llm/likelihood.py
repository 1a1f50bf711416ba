"""Likelihood of texts under a causal self-attention model of subwords.

The attention model reads subword ids in overlapping windows; each id, and the
end of each text, is scored once, with at least half a window before it.  So it
spells out any word, also one never seen.

Words that training documents hold have their frequency there, less a discount.
What the discount frees goes to all words by their spelled probability, so that
the probabilities of all possible next words add up to 1 at most, however many
unseen words there are.  Earlier uses in the same text count beside that.

Word frequencies don't fit one machine.  Documents are dealt into buckets;
each bucket asks for the counts of its own words only, and the counting is
dealt by word.  The attention model has its id frequencies from all training
documents.  A few of them give it weights to start from; then every part of the
corpus teaches a copy of it, with all its texts, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import persist
from strata.llm.subwords import encoder, tokenizer_path
from strata.llm.words import Texts, grouped, mix, text_blocks, word_hashes, word_spans

START = 400           # training documents that the attention model starts from
WINDOW, NEW = 32, 16  # ids a window holds, and how many of them it scores
ROWS, SIZE = 4096, 16
GROUPS, MEMBERS = 16, 16  # groups of ids, and the classes that each has
STEPS, BATCH = 300, 256
HEADS = 256           # windows scored at a time, so that their arrays stay in cache
LEARNED = 128         # the same for windows learned from
DISCOUNT = 0.75       # taken from the count of every known word, for spelled words
PRIOR = 5000          # words that the corpus counts for beside the text so far
BUCKET_DOCS = 4000
END = np.uint64(0x5BD1E995)  # stands for the end of a text among word hashes


def _exp(x: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Exponentials in place, 0 where ``seen`` is, up to a factor per row that
    keeps them finite."""
    if max(x.max(), -x.min()) > 60:
        if seen is not None:
            x[:] = np.where(seen, x, -np.inf)
        x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    if seen is not None:
        x *= seen
    return x


def _sums(x: np.ndarray) -> np.ndarray:
    """Row sums; a product is several times as fast as a sum of short rows."""
    return x @ np.ones((x.shape[-1], 1), np.float32)


class Attention:
    """One causal self-attention layer.  It predicts an id's group, then its
    class in the group, which for the commonest ids is the id itself; within a
    class ids have their frequency in ``counts``.  ``begins`` tells which ids
    can begin a word; a group has only such ids or none."""

    def __init__(self, counts: np.ndarray, begins: np.ndarray):
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        rng, counts = np.random.default_rng(11), counts + 0.05
        beginning = int(np.clip(round(GROUPS * counts[begins].sum() / counts.sum()), 1, GROUPS - 1))
        self.begins = np.arange(GROUPS) < beginning
        self.groups, members = np.empty(len(counts), np.int64), np.empty(len(counts), np.int64)
        for ids, low, n in ((np.flatnonzero(begins), 0, beginning), (np.flatnonzero(~begins), beginning, GROUPS - beginning)):
            rank = np.arange(len(ids))
            ids = ids[np.argsort(-counts[ids], kind="stable")]
            self.groups[ids], members[ids] = low + rank % n, np.minimum(rank // n, MEMBERS - 1)
        self.members = members
        classes = self.groups * MEMBERS + members
        self.within = np.log(counts / np.bincount(classes, counts)[classes]).astype(np.float32)
        self.w = {"e": draw(ROWS, SIZE), "p": draw(WINDOW, SIZE), "q": draw(SIZE, SIZE), "k": draw(SIZE, SIZE), "v": draw(SIZE, SIZE),
                  "o": draw(2 * SIZE, GROUPS), "b": np.zeros(GROUPS, np.float32), "m": draw(GROUPS, 2 * SIZE, MEMBERS), "c": np.zeros((GROUPS, MEMBERS), np.float32)}
        self.steps, self.moments = 0, {n: (np.zeros_like(x), np.zeros_like(x)) for n, x in self.w.items()}

    def _by_group(self, y: np.ndarray, groups: np.ndarray):
        """Rows in the order of their groups, where each group lies, and the
        rows' ``y`` with the logits of the classes in their groups."""
        order = np.argsort(groups.astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
        spans = [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
        y, logits = y.take(order, 0), np.empty((len(y), MEMBERS), np.float32)
        for g, span in spans:
            np.matmul(y[span], self.w["m"][g], out=logits[span])
            logits[span] += self.w["c"][g]
        return order, spans, y, logits

    def weights(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.w.values()])

    def take_weights(self, values: np.ndarray) -> None:
        ends = np.cumsum([x.size for x in self.w.values()])[:-1]
        self.w = {n: v.reshape(x.shape).astype(np.float32) for (n, x), v in zip(self.w.items(), np.split(values, ends))}

    def fit(self, ids: np.ndarray, steps: int, rate: float) -> None:
        """Learn from windows of ``ids``, in random order and each as often as
        any other.  A later call goes on where this one ends."""
        if not len(ids):
            return
        ids = np.resize(ids, max(len(ids), WINDOW + 1))  # too few for a window are repeated
        w, rng, windows = self.w, np.random.default_rng(12), np.empty(0, np.int64)
        rows, groups, members, scale = ids % ROWS, self.groups[ids], self.members[ids], np.float32(SIZE**-0.5)
        cells, before = np.arange(SIZE), np.tri(WINDOW, dtype=np.float32)
        for _ in range(steps):
            while len(windows) < BATCH:
                begins = np.arange(-rng.integers(WINDOW), len(ids) - 1, WINDOW)
                windows = np.append(windows, rng.permutation(np.clip(begins, 0, len(ids) - WINDOW - 1)))
            g = {n: np.zeros_like(v) for n, v in w.items()}
            qkv, flat = np.concatenate([w["q"], w["k"], w["v"]], 1), g["e"].reshape(-1)
            for part in np.split(windows[:BATCH], BATCH // LEARNED):  # so that their arrays stay in cache
                at = part[:, None] + np.arange(WINDOW)
                own, group, member = rows[at], groups[at + 1].ravel(), members[at + 1].ravel()
                x = w["e"].take(own, 0) + w["p"]
                q, k, v = np.split((x.reshape(-1, SIZE) @ qkv).reshape(*own.shape, -1), 3, 2)
                a = q @ k.transpose(0, 2, 1)
                a *= scale
                a = _exp(a, before)
                a /= _sums(a)
                y = np.concatenate([a @ v, x], 2).reshape(-1, 2 * SIZE)
                every, share = np.arange(len(y)), np.float32(1 / (BATCH * WINDOW))
                p = _exp(y @ w["o"] + w["b"])
                p *= share / _sums(p)
                p[every, group] -= share
                g["o"] += y.T @ p
                g["b"] += _sums(p.T)[:, 0]
                dy = p @ w["o"].T
                order, spans, y, p = self._by_group(y, group)
                p = _exp(p)
                p *= share / _sums(p)
                p[every, member[order]] -= share
                for n, span in spans:
                    g["m"][n] += y[span].T @ p[span]
                    g["c"][n] += _sums(p[span].T)[:, 0]
                    np.matmul(p[span], w["m"][n].T, out=y[span])
                dy[order] += y
                dy = dy.reshape(*own.shape, -1)
                ds = dy[..., :SIZE] @ v.transpose(0, 2, 1)
                ds -= np.einsum("bij,bij->bi", ds, a)[..., None]
                ds *= a
                ds *= scale
                d = np.concatenate([ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dy[..., :SIZE]], 2).reshape(-1, 3 * SIZE)
                for n, change in zip("qkv", np.split(x.reshape(-1, SIZE).T @ d, 3, 1)):
                    g[n] += change
                dx = (d @ qkv.T).reshape(x.shape) + dy[..., SIZE:]
                g["p"] += dx.sum(0)
                np.add.at(flat, (own[..., None] * SIZE + cells).ravel(), dx.ravel())
            windows = windows[BATCH:]
            self.steps += 1
            for n in w:
                mean, square = self.moments[n]
                mean += np.float32(0.1) * (g[n] - mean)
                square += np.float32(0.01) * (g[n] ** 2 - square)
                w[n] = w[n] - np.float32(rate / (1 - 0.9**self.steps)) * mean / (np.sqrt(square / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))

    def score(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probabilities, given the ids before it in its text, of
        every id, and of finding at its place any id that can begin a word."""
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        out, starts = self.within[ids], np.zeros(len(ids), np.float32)
        place = np.arange(len(ids)) - first[text]
        heads = np.flatnonzero(place % NEW == 0)
        w, begin = self.w, WINDOW - NEW
        # projections are linear, so they are made once per id and per place
        kv, qx = np.concatenate([w["k"], w["v"]], 1), np.concatenate([w["q"] * np.float32(SIZE**-0.5), np.eye(SIZE, dtype=np.float32)], 1)
        kv, qx = (w["e"] @ kv, w["p"] @ kv), (w["e"] @ qx, w["p"][begin:] @ qx)
        before = np.tri(WINDOW, dtype=np.float32)[begin:]
        # more ids on both sides, so that every window is inside
        rows = np.concatenate([np.zeros(begin + 1, np.int64), ids % ROWS, np.zeros(NEW, np.int64)])
        for part in np.array_split(heads, len(heads) // HEADS + 1):
            # the window ends with the ids before the NEW ones that it scores
            inside = rows[part[:, None] + np.arange(WINDOW)]
            early = np.flatnonzero(place[part] <= begin)
            inside[early] *= np.arange(WINDOW) > begin - place[part[early]][:, None]  # no ids of the text before
            late = inside[:, begin:]
            keys = kv[0].take(inside, 0)
            keys += kv[1]
            y = qx[0].take(late, 0)
            y += qx[1]
            a = _exp(y[..., :SIZE] @ keys[..., :SIZE].transpose(0, 2, 1), before)
            seen = a @ keys[..., SIZE:]
            seen /= _sums(a)
            y[..., :SIZE] = seen
            goal = (part[:, None] + np.arange(NEW)).ravel()
            real = np.flatnonzero(goal < np.repeat(first[text[part] + 1], NEW))
            goal, y = goal[real], y.reshape(-1, 2 * SIZE)[real]
            group, every = self.groups[ids[goal]], np.arange(len(goal))
            p = _exp(y @ w["o"] + w["b"])
            total = _sums(p)[:, 0]
            starts[goal] = np.log(p @ self.begins.astype(np.float32) / total + np.float32(1e-30))
            out[goal] += np.log(p[every, group] / total + np.float32(1e-30))
            order, _, _, p = self._by_group(y, group)
            goal, p = goal[order], _exp(p)
            out[goal] += np.log(p[every, self.members[ids[goal]]] / _sums(p)[:, 0] + np.float32(1e-30))
        return out, starts


class Speller:
    """Reads texts as subword ids, with one more id for the end of a text."""

    def __init__(self, path: str):
        self.coder = encoder(path)
        vocabulary = self.coder.tokenizer.get_vocab()
        self.end = max(vocabulary.values()) + 1
        self.bytes, self.begins = np.zeros(self.end + 1, np.int64), np.zeros(self.end + 1, bool)
        for token, i in vocabulary.items():  # byte-level vocabularies write each byte as one character
            self.bytes[i], self.begins[i] = len(token), token[0] in "\u0109\u010a\u010b\u010c\u010d\u0120"
        self.begins[self.end] = True

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids, first = self.coder.encode(texts)
        return np.insert(ids.astype(np.int64), first[1:], self.end), first + np.arange(len(first))

    def all_ids(self, column: pa.Array) -> np.ndarray:
        return np.concatenate([self.ids(t)[0] for t in text_blocks(column)] or [np.empty(0, np.int64)])

    def spelled(self, model: Attention, texts: Texts) -> np.ndarray:
        """Log-probability of every word, and of the end of each text, given
        that a new word or the end comes next."""
        ids, first = self.ids(texts)
        logs, starts = model.score(ids, first)
        _, ends, words = word_spans(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        # white space belongs to what follows it
        owner = np.minimum(np.searchsorted(ends, np.cumsum(self.bytes[ids]) - self.bytes[ids], "right"), words[text + 1]) + text
        owner[first[1:] - 1] = words[1:] + np.arange(len(texts))
        begin = np.flatnonzero(np.diff(owner, prepend=-1))
        own, given = np.add.reduceat(logs, begin), starts[begin]
        given[np.searchsorted(begin, first[:-1])] = 0
        own -= given
        own[:-1] += given[1:]  # the word ends where another begins
        out = np.zeros(words[-1] + len(texts))  # a word that an earlier id has covered is certain
        out[owner[begin]] = np.minimum(own, 0)
        return out


def _learn(docs: DataFrame, path: str) -> Attention:
    """An attention model of the training documents.  Only counts by id and one
    average of the weights come to the driver, whatever the corpus."""
    training = docs.where(~F.col("held_out"))
    speller = Speller(path)
    start = speller.all_ids(training.orderBy(F.xxhash64("id"), "id").limit(START).select("text").toArrow()["text"].combine_chunks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(path)
        total = np.zeros(speller.end + 1, np.int64)
        for batch in batches:
            total += np.bincount(speller.all_ids(batch.column(0)), minlength=len(total))
        yield pa.record_batch({"token": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(speller.end + 1, np.int64)
    found = training.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts[found["token"].to_numpy()] += found["n"].to_numpy()
    model = Attention(counts, speller.begins)
    model.fit(start, STEPS, 0.02)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, n = Speller(path), 0
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                ids, _ = speller.ids(texts)
                model.fit(ids, (len(ids) + WINDOW) // (BATCH * WINDOW) + 1, 0.004)  # windows that hold every id
                n += len(ids)
        if n:
            yield pa.record_batch({"weights": pa.array([model.weights()], pa.list_(pa.float64())), "n": [float(n)]})

    taught = training.select("text").mapInArrow(teach, "weights array<double>, n double").select(array_to_vector("weights").alias("weights"), "n", (F.spark_partition_id() % 256).alias("part"))
    # averaged in two steps, so that no task reads the copies of all parts
    mean = lambda rows: rows.agg(Summarizer.mean(F.col("weights"), F.col("n")).alias("weights"), F.sum("n").alias("n"))
    average = mean(mean(taught.groupBy("part")).groupBy(F.lit("all"))).first()
    if average:  # none without training documents
        model.take_weights(average["weights"].toArray())
    return model


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text with END behind each, and where texts begin."""
    words, first = word_hashes(texts, lower=True)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def score_texts(df: DataFrame, held_out_col: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Per row: id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training documents have), ``train_tokens`` (all of those),
    ``base_score`` and ``score``, both log10 probabilities of the text: by
    smoothed frequencies alone, and by the model.  A word's probability is that
    of its lower-cased form, at least as its text spells it.

    Rows with ``held_out_col`` true aren't learned from.  A null text counts as
    empty and has the end alone.  Repeated rows count as often as they come.
    Other columns aren't returned.  An empty table gives no rows.
    """
    path = tokenizer_path(tokenizer)
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(held_out_col).alias("held_out"))
    buckets = docs.count() // BUCKET_DOCS + 1
    docs = docs.withColumn("bucket", F.pmod(F.xxhash64("id", "text"), F.lit(buckets).cast("long")))
    model = _learn(docs, path)

    def ask(table: pa.Table) -> pa.Table:
        """The different words of a bucket with their counts in its training texts."""
        held_out, bucket = table["held_out"].to_numpy(), table["bucket"][0].as_py()
        tokens, learned = [], []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for texts in text_blocks(batch.column(0)):
                own, first = _tokens(texts)
                tokens.append(own)
                learned.append(np.repeat(~held_out[texts.first:texts.first + len(texts)].astype(bool), np.diff(first)))
        tokens, learned = np.concatenate(tokens), np.concatenate(learned)
        different, which = np.unique(tokens, return_inverse=True)
        counts = np.bincount(which, learned).astype(np.int64)
        shard = (mix(different) % np.uint64(buckets)).astype(np.int64)
        parts = [np.flatnonzero(shard == s) for s in np.unique(shard)]
        return pa.table({"shard": pa.array([int(shard[p[0]]) for p in parts]), "bucket": pa.array([bucket] * len(parts)), "words": pa.array([different[p].tobytes() for p in parts]), "counts": pa.array([counts[p].tobytes() for p in parts])})

    def answer(table: pa.Table) -> pa.Table:
        """Add up counts over buckets and return to each those of its words."""
        words, counts = ([np.frombuffer(x, kind) for x in table[name].to_pylist()] for name, kind in (("words", np.uint64), ("counts", np.int64)))
        different, which = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(which, np.concatenate(counts), len(different)).astype(np.int64)
        back = np.split(total[which], np.cumsum([len(w) for w in words])[:-1])
        n = table.num_rows
        return pa.table({"bucket": table["bucket"], "words": table["words"], "counts": pa.array([x.tobytes() for x in back]), "tokens": pa.array([int(total.sum())] + [0] * (n - 1)), "distinct": pa.array([int((total > 0).sum())] + [0] * (n - 1))})

    asked = docs.groupBy("bucket").applyInArrow(ask, "shard long, bucket long, words binary, counts binary")
    lexicon = persist(asked.groupBy("shard").applyInArrow(answer, "bucket long, words binary, counts binary, tokens long, distinct long"), "lexicon")
    totals = lexicon.agg(F.sum("tokens"), F.sum("distinct")).first()
    all_tokens, all_distinct = totals[0] or 0, totals[1] or 0
    freed = DISCOUNT * all_distinct / all_tokens if all_tokens else 1.0

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        words, counts = (np.concatenate([np.frombuffer(x, kind) for x in right[name].to_pylist()]) for name, kind in (("words", np.uint64), ("counts", np.int64)))
        order, speller = np.argsort(words), Speller(path)
        words, counts = words[order], counts[order]
        out = []
        for texts in text_blocks(left["text"].combine_chunks()):
            tokens, first = _tokens(texts)
            count = counts[np.searchsorted(words, tokens)]
            base = (count + 0.5) / (all_tokens + 0.5 * (all_distinct + 1))
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            # earlier uses of the same word in the same text
            _, which = grouped(mix(tokens + mix(text.astype(np.uint64))))
            by = np.argsort(which, kind="stable")
            new = np.append(True, which[by][1:] != which[by][:-1])
            uses = np.empty(len(tokens))
            uses[by] = np.arange(len(tokens)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            before = np.arange(len(tokens)) - first[text]
            with np.errstate(divide="ignore"):  # the logarithm of 0 adds nothing
                known = np.log(uses + PRIOR * np.maximum(count - DISCOUNT, 0) / max(all_tokens, 1))
            joined = np.logaddexp(known, np.log(PRIOR * freed) + speller.spelled(model, texts)) - np.log(before + PRIOR)
            out.append([np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in ((count > 0).astype(np.int64), np.log10(base), joined / np.log(10)))])
        n, known, base, full = (np.concatenate(x) for x in zip(*out))
        return pa.table({"id": left["id"], "held_out": left["held_out"], "n_tokens": n, "n_known": known, "train_tokens": np.full(len(n), all_tokens), "base_score": base, "score": full})

    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.groupBy("bucket").cogroup(lexicon.groupBy("bucket")).applyInArrow(score, schema).withColumnRenamed("id", id_col)
