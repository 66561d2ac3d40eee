"""Text scores from a log-bilinear language model trained by noise-contrastive estimation."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.staging import staged

#: Words that the model predicts in one step, and the least number of classes by spelling for all others.
FREQUENT, CLASSES = 128, 64
#: The model learns each word that occurs at least sqrt(tokens) / LEARNT times, so their number grows with the texts.
LEARNT = 100
#: Words looked up in every task are those that make up at least one in LOOKED_UP tokens.
LOOKED_UP = 300_000
#: Preceding words that a prediction sees, length of word vectors, positions per step, noise words.
CONTEXT, WIDTH, BATCH, NOISE = 5, 24, 1024, 64
#: Positions that follow each other in a step, so that they share the vectors of their contexts.
STRETCH = 16
#: Tokens that are scored together, but for longer texts.
TOGETHER = 150_000
#: The token after a text's last word. No word is empty.
END = b""


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in a row, with A-Z in lower case, and which text each comes from."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    owner = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    flat = words.flatten().cast(pa.binary())
    real = pc.not_equal(pc.binary_length(flat), 0)  # white space at the ends leaves empty ones
    return flat.filter(real), owner[real.to_numpy(zero_copy_only=False)]


def spelling_class(word: bytes, classes: int) -> int:
    """The class of a word, from its last three bytes."""
    return zlib.crc32(word[-3:]) % classes


@dataclass
class Vocabulary:
    """Symbols are the ``frequent`` words that the model learns, then the rest of each class.

    ``heads`` has what is predicted first for each symbol: itself, or its class. ``words`` are those
    with an entry in ``symbols`` and ``counts``; the first is the end.
    """

    words: pa.Array
    symbols: np.ndarray
    counts: np.ndarray
    frequent: int
    symbol_counts: np.ndarray
    heads: np.ndarray
    class_mass: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """All tokens of some texts in a row: the place of each in ``words``, or -1, its symbol and its text.

        The words without a place come last.
        """
        words, owner = split_words(texts)
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        symbols, rare = self.symbols[places], places < 0
        missing = words.filter(pa.array(rare))
        endings = pc.binary_slice(missing, -3).dictionary_encode()
        classes = np.array([self.frequent + spelling_class(e, len(self.class_mass)) for e in endings.dictionary.to_pylist()], np.int64)
        symbols[rare] = classes[endings.indices.to_numpy()]
        ends = np.searchsorted(owner, np.arange(len(texts)), "right")
        return np.insert(places, ends, 0), np.insert(symbols, ends, self.symbols[0]), np.insert(owner, ends, np.arange(len(texts))), missing


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every token in all texts: word (binary) and n."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = split_words(batch["text"])[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([len(batch)])], ["word", "n"])

    return docs.select("text").mapInArrow(batches, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The bounded part of the word counts that every task needs."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = total**0.5 / LEARNT
    common = counts.filter((F.col("n") * LOOKED_UP >= total) | (F.col("n") >= least) | (F.col("word") == F.lit(END))).collect()  # at most LOOKED_UP + LEARNT * sqrt(total) + 1
    common.sort(key=lambda r: (r["word"] != END, -r["n"], r["word"]))
    learnt = max(FREQUENT, sum(r["n"] >= least for r in common))
    frequent = {bytes(r["word"]): r["n"] for r in common[:learnt]} or {END: 0}
    classes = max(CLASSES, int(len(frequent) ** 0.5))  # about as many as words in each
    kind = F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")) % classes
    per_class = np.zeros((classes, 2))
    for r in counts.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        per_class[r["kind"]] = r["n"], r["words"]
    for word, n in frequent.items():
        per_class[spelling_class(word, classes)] -= (n, 1) if distinct else (0, 0)
    known = frequent | {bytes(r["word"]): r["n"] for r in common[learnt:]}
    symbols = [i if i < len(frequent) else len(frequent) + spelling_class(w, classes) for i, w in enumerate(known)]
    single = min(FREQUENT, len(frequent))
    heads = [i if i < single else single + spelling_class(w, classes) for i, w in enumerate(frequent)]
    return Vocabulary(
        pa.array(list(known), pa.binary()), np.array(symbols), np.array(list(known.values())), len(frequent), np.concatenate((list(frequent.values()), per_class[:, 0])),
        np.concatenate((heads, single + np.arange(classes))), per_class[:, 0] + 0.5 * (per_class[:, 1] + 1), total, distinct,
    )


class LogBilinearModel:
    """Predicts a symbol from the weighted sum of the vectors of the symbols before it.

    A frequent word is predicted in one step. Any other symbol takes two: its class, then the symbol
    among those of the class, so that a normalised probability needs few of the symbols' scores.
    """

    def __init__(self, vocabulary: Vocabulary):
        counts, self.heads = vocabulary.symbol_counts + 0.5, vocabulary.heads
        self.size, first = len(counts), int(self.heads[-1]) + 1
        self.single = first - len(vocabulary.class_mass)
        shares = [np.bincount(self.heads, counts, first), counts[self.single :]]
        self.noise = [s / s.sum() for s in shares]
        inner = self.heads[self.single :] - self.single
        self.members = np.argsort(inner, kind="stable")  # class by class
        self.bounds = np.searchsorted(inner[self.members], np.arange(len(vocabulary.class_mass) + 1))
        self.rank = np.empty(len(inner), int)
        self.rank[self.members] = np.arange(len(inner)) - self.bounds[inner[self.members]]
        rng = np.random.default_rng(5)
        vectors = rng.normal(0, 0.3, (self.size + 1, WIDTH))  # the extra symbol fills empty context
        vectors[self.single : vocabulary.frequent] = 0  # rarer words count as context once something is learnt of them
        outputs = [np.column_stack((rng.normal(0, 0.1, (len(n), WIDTH)), np.log(n))) for n in self.noise]  # the last column is added to each score
        self.values = [v.astype(np.float32) for v in (vectors, np.full((CONTEXT, WIDTH), 0.5), *outputs)]

    def rows(self) -> np.ndarray:
        """All parameters, in rows of one length."""
        return np.vstack([np.pad(v, ((0, 0), (0, WIDTH + 1 - v.shape[1]))) for v in self.values])

    def load(self, rows: np.ndarray) -> None:
        parts = np.split(rows.astype(np.float32), np.cumsum([len(v) for v in self.values])[:-1])
        self.values = [np.ascontiguousarray(p[:, : v.shape[1]]) for p, v in zip(parts, self.values)]

    def line(self, texts: list[np.ndarray]) -> np.ndarray:
        """All symbols of some texts in a row, with CONTEXT empty places before each text."""
        blank = np.full(CONTEXT, self.size)
        return np.concatenate([x for text in texts for x in (blank, text)])

    def predicted(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For stretches [row, place] of a line: the vectors, which places hold a symbol to predict, and the mixes.

        The first CONTEXT places of a stretch only serve as context. A mix is the weighted sum of the
        vectors before a symbol, and a last column of ones.
        """
        vectors, count = self.values[0][stretches], stretches.shape[1] - CONTEXT
        real = stretches[:, CONTEXT:] < self.size
        mixes = np.ones((*real.shape, WIDTH + 1), np.float32)
        mixes[:, :, :WIDTH] = sum(vectors[:, CONTEXT - back : CONTEXT - back + count] * w for back, w in enumerate(self.values[1], 1))
        return vectors, real, mixes[real]

    def train(self, texts: Iterator[np.ndarray], rate: float = 0.15) -> int:
        """One pass of noise-contrastive estimation over the texts; returns the symbols seen.

        Each step tells the true symbols of BATCH positions from NOISE symbols drawn by frequency,
        once among frequent words and classes, and once among the symbols of all classes.
        """
        rng, seen, held, size = np.random.default_rng(6), 0, [], 0
        squares = [np.full_like(v, 1e-2) for v in self.values]
        offsets = [np.log(NOISE * n).astype(np.float32) for n in self.noise]
        sums = [np.cumsum(n) for n in self.noise]

        def add(which: int, at: np.ndarray, slopes: np.ndarray, count: int) -> None:
            """Move the rows ``at`` of a table, which may recur, along the slopes."""
            value, square, order = self.values[which], squares[which], np.argsort(at, kind="stable")
            line = at[order]
            first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
            rows, slope = line[first], np.add.reduceat(slopes[order], first, axis=0) / np.float32(count**0.5)
            square[rows] = total = square[rows] + slope**2
            value[rows] += rate * slope / np.sqrt(total)

        def contrast(level: int, mix: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The pull on each mix, and the rows of the level's outputs to move with their slopes."""
            outputs, offset = self.values[2 + level], offsets[level]
            drawn = np.minimum(np.searchsorted(sums[level], rng.random(NOISE), "right"), len(offset) - 1)
            own, noise = outputs[right], outputs[drawn]
            with np.errstate(over="ignore"):  # the share is then 0
                true = 1 / (1 + np.exp(np.einsum("ij,ij->i", mix, own) - offset[right]))
                false = mix @ noise.T
                np.exp(np.subtract(offset[drawn], false, out=false), out=false)
                np.divide(-1, np.add(false, 1, out=false), out=false)
            return (true[:, None] * own + false @ noise)[:, :WIDTH], np.concatenate((right, drawn)), np.vstack((true[:, None] * mix, false.T @ mix))

        def step(stretches: np.ndarray) -> None:
            vectors, real, mix = self.predicted(stretches)
            right = stretches[:, CONTEXT:][real]
            deep = np.flatnonzero(right >= self.single)
            pull, *first = contrast(0, mix, self.heads[right])
            more, *second = contrast(1, mix[deep], right[deep] - self.single)
            pull[deep] += more
            pulls, slopes = np.zeros((*real.shape, WIDTH), np.float32), np.zeros_like(vectors)
            pulls[real], turns = pull, np.empty((CONTEXT, WIDTH), np.float32)
            for back, w in enumerate(self.values[1], 1):
                seen_by = slice(CONTEXT - back, CONTEXT - back + real.shape[1])
                slopes[:, seen_by] += pulls * w
                turns[back - 1] = np.einsum("ijk,ijk->k", pulls, vectors[:, seen_by])
            add(0, stretches.ravel(), slopes.reshape(-1, WIDTH), len(right))
            add(1, np.arange(CONTEXT), turns, len(right))
            add(2, *first, len(right))
            add(3, *second, len(right))

        def steps() -> None:
            line = np.append(self.line(held), np.full(STRETCH, self.size))
            starts = rng.permutation(np.arange(0, len(line) - CONTEXT - STRETCH + 1, STRETCH))
            for at in range(0, len(starts), BATCH // STRETCH):
                step(line[starts[at : at + BATCH // STRETCH, None] + np.arange(CONTEXT + STRETCH)])

        for text in texts:
            held.append(text)
            size, seen = size + len(text), seen + len(text)
            if size > 100 * BATCH:
                steps()
                held, size = [], 0
        if held:
            steps()
        return seen

    def log_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """Normalised log10 probability of every symbol of some texts, in a row."""
        _, _, outputs, inner = self.values
        layer = np.ascontiguousarray(outputs.T)
        line = self.line(texts)
        right = line[line < self.size]
        heads, mixes = self.heads[right], np.empty((len(right), WIDTH + 1), np.float32)
        found, done = np.empty(len(right)), 0
        for at in range(0, len(line) - CONTEXT, 512):  # so few that their scores stay in the processor's cache
            mix = self.predicted(line[None, at : at + CONTEXT + 512])[2]
            part = slice(done, done := done + len(mix))
            mixes[part] = mix
            found[part] = _log_shares(mix @ layer, heads[part])
        deep = np.flatnonzero(right >= self.single)
        deep = deep[np.argsort(heads[deep], kind="stable")]
        edges = np.searchsorted(heads[deep], self.single + np.arange(len(self.bounds)))
        for kind in np.flatnonzero(np.diff(edges)).tolist():
            layer = np.ascontiguousarray(inner[self.members[self.bounds[kind] : self.bounds[kind + 1]]].T)
            for at in range(edges[kind], edges[kind + 1], 512):
                part = deep[at : min(at + 512, edges[kind + 1])]
                found[part] += _log_shares(mixes[part] @ layer, self.rank[right[part] - self.single])
        return found / np.log(10)


def _log_shares(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Per row of ``scores``, the log of the share that the entry ``own`` has in the sum of all exponentials."""
    chosen = scores[np.arange(len(scores)), own]
    with np.errstate(over="ignore", divide="ignore"):
        total = np.log(np.exp(scores) @ np.ones(scores.shape[1], np.float32))
    if not np.isfinite(total).all():  # beyond what a float holds without moving the largest to 0
        top = scores.max(axis=1)
        total = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
    return chosen - total


def train_model(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinearModel:
    """Train on every text: a model per partition from one start. Each row of parameters is averaged
    over the partitions that changed it, by the tokens seen."""
    model = LogBilinearModel(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    block = 256  # rows that travel together

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        local = LogBilinearModel(words)
        start = local.rows()

        def texts() -> Iterator[np.ndarray]:
            for batch in rows:
                _, symbols, owner, _ = words.look_up(batch["text"])
                yield from np.split(symbols, np.flatnonzero(np.diff(owner)) + 1) if len(symbols) else ()

        seen = local.train(texts())
        end = local.rows()
        changed = np.flatnonzero((start != end).any(axis=1))
        for part in np.split(changed, np.flatnonzero(np.diff(changed // block)) + 1):
            if len(part):
                yield packed(int(part[0]) // block, part, end[part], float(seen))

    def packed(at: int, places: np.ndarray, values: np.ndarray, weight: float) -> pa.RecordBatch:
        columns = [pa.array([at]), pa.array([places.astype("<i8").tobytes()]), pa.array([values.astype("<f4").tobytes()]), pa.array([weight])]
        return pa.RecordBatch.from_arrays(columns, ["block", "places", "rows", "weight"])

    def unpacked(places: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(places, "<i8"), np.frombuffer(values, "<f4").reshape(-1, WIDTH + 1)

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, places, values, weight in zip(*(c.to_pylist() for c in batch.columns)):
                places, values = unpacked(places, values)
                total = sums.setdefault(at, np.zeros((block, WIDTH + 2)))
                total[places - at * block] += np.column_stack((values * weight, np.full(len(values), weight)))
        for at, total in sums.items():
            own = np.flatnonzero(total[:, -1])
            yield packed(at, own + at * block, total[own, :-1] / total[own, -1:], 1.0)

    schema = "block long, places binary, rows binary, weight double"
    means = docs.select("text").mapInArrow(batches, schema).repartition("block").mapInArrow(averaged, schema)
    rows = model.rows()
    for r in means.select("places", "rows").collect():  # as large as the model
        places, values = unpacked(r["places"], r["rows"])
        rows[places] = values
    model.load(rows)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how likely the text is after learning from ``training``.

    Columns: doc_id, n_tokens, n_known (tokens that occur in the training texts), train_tokens,
    base_score (log10 probability by word frequency alone) and score (by the model). A word too
    rare to be learnt has the probability of the rest of its spelling class times its share of it, so the
    probabilities of all words, with one share for unseen ones, add up to 1. Null texts hold only the end.

    Frequent words are looked up in a table of bounded size. Rare ones are joined with the counts
    of all words, summed per text. Repeated rows are scored one by one; without training texts
    every word is unseen; an empty table gives no rows.
    """
    counts = staged(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts)
    model = train_model(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((model, vocabulary))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary = shared.value
        start = vocabulary.frequent
        mass = np.concatenate((np.zeros(start), np.log10(vocabulary.class_mass)))
        log_counts = np.append(np.log10(vocabulary.counts + 0.5), 0.0)  # the last for words to be looked up
        row_id = TaskContext.get().partitionId() << 40
        for batch in rows:
            places, line, owner, missing = vocabulary.look_up(batch["text"])
            bounds, count = np.searchsorted(owner, np.arange(len(batch) + 1)), len(batch)
            chances = np.empty(len(line))
            ends = np.unique(np.searchsorted(bounds, np.arange(0, len(line) + TOGETHER, TOGETHER)).clip(0, count))
            for part in [bounds[a : b + 1] for a, b in zip(ends, ends[1:])]:
                chances[part[0] : part[-1]] = model.log_chances(np.split(line[part[0] : part[-1]], part[1:-1] - part[0]))
            logs, known = log_counts[places], np.append(vocabulary.counts, 0)[places] > 0
            sums = [np.bincount(owner, w, count) for w in (known, logs, chances + np.where(line >= start, logs, 0) - mass[line])]
            words = np.append(0, np.cumsum(np.bincount(owner[places < 0], minlength=count)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row_id, row_id + count)), batch["doc_id"], pa.array(np.diff(bounds)), pa.array(sums[0].astype(np.int64)),
                pa.array(sums[1]), pa.array(sums[2]), pa.ListArray.from_arrays(pa.array(words, pa.int32()), missing),
            ], names)
            row_id += count

    names = ["row_id", "doc_id", "n_tokens", "found", "base", "model", "rare"]
    schema = "row_id long, doc_id long, n_tokens long, found long, base double, model double, rare array<binary>"
    scored = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, schema), "text-scores")

    rare = scored.select("row_id", F.explode("rare").alias("word"))
    looked_up = rare.join(counts, "word", "left").groupBy("row_id").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("also")
    )
    more, scale = F.coalesce("more", F.lit(0.0)), float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return scored.drop("rare").join(looked_up, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("found") + F.coalesce("also", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * scale).alias("base_score"), (F.col("model") + more).alias("score"),
    )
