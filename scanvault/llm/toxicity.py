"""Toxicity scores from abusive terms, misspelled ones included, and the words around them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.llm.batches import bounded
from scanvault.llm.components import written
from scanvault.llm.forest import Forest
from scanvault.llm.sequences import IS_MARK, text_bytes, word_spans
from scanvault.session import ship_package

#: Terms of abuse to look for.
LEXICON = """
bastard clown coward disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic pig scum stupid trash
ugly vermin worthless
""".split()
FUZZY_LENGTH = 5
WINDOW = 10
MAX_EXAMPLES = 50_000
QUOTES = np.isin(np.arange(256), list(b"\"'`"))


def automaton(lexicon: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Transitions and final edits of an automaton for the lexicon with up to one edit.

    It runs the lexicon's trie and a Levenshtein automaton side by side: a state is a set of
    (beginning of a term, edits used). Terms under ``FUZZY_LENGTH`` letters must match as they
    are. State 0 is dead and 1 the start; final edits are 2 where no term ends.
    """
    lexicon = [bytes(b for b in t.encode() if b & 0xC0 != 0x80).decode("latin-1") for t in lexicon]
    tries = [{t[:i] for t in lexicon if len(t) >= least for i in range(len(t) + 1)} for least in (0, FUZZY_LENGTH)]
    letters = sorted({c for t in lexicon for c in t})
    after = [{p: [c for c in letters if p + c in trie] for p in trie} for trie in tries]

    def closed(nodes: set) -> frozenset:
        skipped = {(p + c, 1) for p, used in nodes if not used and p in tries[1] for c in after[1][p]}
        return frozenset(nodes | skipped)

    def step(state: frozenset, letter: str) -> frozenset:
        to = set()
        for p, used in state:
            if p + letter in tries[used] and letter:
                to.add((p + letter, used))
            if not used and p in tries[1]:
                to.add((p, 1))
                to.update((p + c, 1) for c in after[1][p])
        return closed(to)

    states = {frozenset(): 0, closed({("", 0)}): 1}
    rows, ends = [], []
    for state in (queue := list(states)):
        row = np.zeros(256, dtype=np.int32)
        for letter in ["", *letters]:
            to = step(state, letter)
            if to not in states:
                states[to] = len(states)
                queue.append(to)
            row[ord(letter) if letter else slice(None)] = states[to]
        rows.append(row)
        ends.append(min((used for p, used in state if p in lexicon), default=2))
    return np.array(rows), np.array(ends)


def features(column: pa.Array, steps: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text: exact and misspelled terms, quoted ones, their share of all words, and the
    most abuse and the most quotation marks in a window of words around a term."""
    data, offsets = text_bytes(column)
    whole = (data & 0xC0) != 0x80  # one symbol per character, so that an accent is one edit
    offsets = np.concatenate([[0], np.cumsum(whole)])[offsets]
    data = data[whole]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, stops, first = word_spans(data, offsets, IS_MARK)
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    state, active, at = np.ones(len(starts), np.int32), np.arange(len(starts)), 0
    while len(active):
        state[active] = steps[state[active], data[starts[active] + at]]
        at += 1
        active = active[(state[active] > 0) & (starts[active] + at < stops[active])]
    edits = ends[state]
    hit = edits < 2
    around = np.concatenate([[False], QUOTES[data], [False]])
    marks = around[starts].astype(np.int64) + around[stops + 1]

    def near(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        place = np.flatnonzero(hit)
        return sums[np.minimum(place + WINDOW + 1, first[text[place] + 1])] - sums[np.maximum(place - WINDOW, first[text[place]])]

    out = np.zeros((len(size), 7))
    for i, values in enumerate((edits == 0, edits == 1, hit & (marks > 0))):
        out[:, i] = np.bincount(text[values], minlength=len(size))
    out[:, 3] = (out[:, 0] + out[:, 1]) / np.maximum(size, 1)
    np.maximum.at(out[:, 4], text[hit], near(hit))
    np.maximum.at(out[:, 5], text[hit], near(marks))
    out[:, 6] = size
    return out


def telling_terms(examples: DataFrame) -> list[str]:
    """Words of toxic examples (``text``, ``toxic``) that clean ones hardly use, the commonest first.

    Three in four of a word's texts must be toxic, and so many of them that chance (the Chernoff
    bound) would bring less than one of all words that far. What counts is the word's own
    texts, so that a language with few examples gets its terms too.
    """
    texts = examples.dropDuplicates(["text"])
    share = texts.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return []
    words = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), " "))
    counts = texts.select("toxic", F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(
        F.sum("toxic").alias("n"), F.count("*").alias("all"))
    counts = written(counts, "words")
    clean = F.col("all") - F.col("n")
    surprise = F.col("n") * F.log(F.col("n") / F.col("all") / share) + F.when(
        clean > 0, clean * F.log(clean / F.col("all") / (1 - share))).otherwise(0)
    told = counts.where((F.col("n") >= 0.75 * F.col("all")) & (F.col("n") > share * F.col("all")))
    return [r.word for r in told.where(surprise > log(max(counts.count(), 1))).orderBy(F.desc("n"), "word").collect()]


def toxicity_scores(docs: DataFrame, labels: DataFrame, lexicon: list[str] = LEXICON,
                    max_examples: int = MAX_EXAMPLES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, ``score``) with how likely each text is toxic, from 0 to 1.

    ``lexicon`` grows by terms that tell toxic examples from clean ones, which covers other
    languages. A forest learns from ``labels`` (the id and ``toxic``), at most ``max_examples`` rows of
    them in the order of a hash; without usable labels all scores are 0. Only the text is
    scored. Null and empty texts have no terms and are scored like clean ones; repeated rows
    score alike; null ids are scored but never learned from; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    known = written(labels.select(F.col(id_column).alias("id"), "toxic").where("toxic in (0, 1)").orderBy(
        F.xxhash64("id"), "id").limit(max_examples), "examples")
    terms = telling_terms(rows.join(known, "id").select("text", "toxic"))
    shared = spark.sparkContext.broadcast(automaton([*lexicon, *(t for t in terms if t not in lexicon)]))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = features(batch["text"], *shared.value)
            yield pa.record_batch({"id": batch["id"], "features": pa.array(list(found), pa.list_(pa.float64()))})

    measured = written(rows.mapInArrow(measure, f"id {kind}, features array<double>"), "toxicity")
    examples = measured.join(known, "id").orderBy(F.xxhash64("id"), "id", "features").limit(max_examples).collect()
    judge = spark.sparkContext.broadcast(Forest(
        np.array([r.features for r in examples]), np.array([r.toxic for r in examples], dtype=float), depth=6,
    ) if examples else None)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array(batch["features"].to_pylist(), dtype=float).reshape(-1, 7)
            values = judge.value.scores(table) if judge.value else np.zeros(len(table))
            yield pa.record_batch({"id": batch["id"], "score": pa.array(values, pa.float64())})

    return measured.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, chosen by checksum, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scores = toxicity_scores(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
