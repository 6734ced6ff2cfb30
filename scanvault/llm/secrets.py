"""Detection of credentials in texts, with a learned filter for false alarms."""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from scanvault.llm.batches import bounded
from scanvault.llm.forest import Forest
from scanvault.session import ship_package

#: What may be a credential: a long run of the characters that keys are written in.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/=.~-]{16,}")
#: What else may be one: the value given to a password, token or the like, quoted or not.
ASSIGNED = re.compile(r"""(?ix) (?:token|secret|passw(?:or)?d|passphrase|pwd|api[ _-]?key|access[ _-]?key|auth|credentials?|private[ _-]?key)
    ["']? \s{0,3} (?:=|:|:=|=>) \s{0,3} (?: "([^"\s]{6,})" | '([^'\s]{6,})' | ([^\s"']{5,}[^\s"'.,;:)\]}>]) )""")
CONTEXT = 40
MASK = "[SECRET]"

#: Words that often stand before a credential.
HINTS = re.compile(r"(?i)token|secret|passw|pwd|api.?key|access.?key|auth|bearer|credential|private")
#: Words that often stand before a checksum or another public identifier.
PUBLIC = re.compile(r"(?i)commit|sha\d*|md5|digest|checksum|uuid|revision|version|href|path|file|class|import")
#: Common parts of identifiers, file names and placeholders.
PARTS = """
about account address admin after application array backup before build button cache change client cloud
code common config content control count create current data database default delete description device
digital document download element email error event example export field file filter folder format function
general group handler image import index information input install item java language layout library link
list local location log main manager message method model module name network number object option order
output package page parameter password path picture place plugin process product profile project property
public python query record release report request resource response result return sample schema screen
search section server service session setting source standard start state status storage string style system
table template test text time title token type update upload user value version video view web window your
""".split()
PART = re.compile("|".join(sorted(PARTS, key=len, reverse=True)))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of all that may be a credential, in order and apart from each other."""
    assigned = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]
    out, at = [], 0
    for start, end in (m.span() for m in CANDIDATE.finditer(text)):
        while at < len(assigned) and assigned[at][1] <= start:
            at += 1
        if at == len(assigned) or assigned[at][0] >= end:
            out.append((start, end))
    return sorted(out + assigned)


def features(before: str, value: str, after: str) -> list[float]:
    """Numbers on a candidate and its neighbours: length, character changes, known parts, path, words nearby."""
    size = len(value)
    kinds = value.translate(KINDS)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    known = sum(map(len, PART.findall(value.lower())))
    vowels = sum(map(value.lower().count, "aeiou"))
    return [
        size, changes / size, known / size, kinds.count("0") / size, kinds.count("A") / size, vowels / size,
        len(set(value)) / min(size, 64), sum(not c.isalnum() and c not in "/.-_" for c in value), value.count("/") + value.count("."), value.count("-") + value.count("_"),
        bool(HINTS.search(before)), bool(PUBLIC.search(before)), bool(re.search(r"[=:]\s*[\"']?$", before)),
        after[:1] in ("'", '"') and before[-1:] == after[:1],
    ]


KINDS = str.maketrans(string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10)


def example_findings(n: int = 4000, seed: int = 3) -> list[tuple[str, str, str, int]]:
    """Invented labelled findings (before, value, after, label) to start from without own ones.

    Credentials are random keys in usual alphabets; the others are long words, identifiers,
    paths, checksums, UUIDs and placeholders.
    """
    rng = random.Random(seed)
    alphabets = ["0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits,
                 string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-"]
    syllables = [a + b for a in "bcdfghlmnprstvw" for b in ("a", "e", "i", "o", "u", "er", "an", "st", "ch", "tion")]

    def key() -> str:
        prefix = rng.choice(["", "", "", "key_", "sk-", "tok_", "AK"])
        alphabet = rng.choice(alphabets)
        return prefix + "".join(rng.choices(alphabet, k=rng.choice([20, 24, 32, 40, 40, 48, 64])))

    def word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(6, 14)))

    def password() -> str:
        if rng.random() < 0.4:
            return "".join(rng.choices(rng.choice(alphabets), k=rng.randint(8, 16)))
        start = list("".join(rng.choices(syllables, k=rng.randint(2, 4))))
        start[0] = start[0].upper() if rng.random() < 0.7 else start[0]
        for _ in range(rng.randint(0, 2)):
            start[rng.randrange(len(start))] = rng.choice(string.digits)
        return "".join(start) + "".join(rng.choices("!$&@#%*?+", k=rng.randint(0, 2))) + str(rng.randrange(1, 10**4))

    def plain() -> str:
        return rng.choice([
            rng.choice(PARTS), word()[:rng.randint(6, 12)], word()[:rng.randint(6, 12)].capitalize(), "_".join(rng.choices(PARTS, k=2)),
            ".".join(rng.choices(PARTS, k=2)), "${" + rng.choice(PARTS).upper() + "}", "<" + rng.choice(PARTS) + ">",
            rng.choice(PARTS) + "()", "*" * rng.randint(6, 12), rng.choice(["Bearer", "required", "undefined", "optional"])])

    harmless = [
        word, word, lambda: word().capitalize() + rng.choice([".", "", "..."]), lambda: word().upper(),
        lambda: "".join(p.capitalize() for p in rng.choices(PARTS, k=4)), lambda: "_".join(rng.choices(PARTS, k=4)),
        lambda: "/".join(rng.choices(PARTS, k=5)) + ".html", lambda: ".".join([*rng.choices(PARTS, k=4), "com"]),
        lambda: str(uuid.UUID(int=rng.getrandbits(128))), lambda: rng.choice("x*-=._0") * rng.randint(16, 40),
        lambda: "your_" + "_".join(rng.choices(PARTS, k=3)), lambda: "-".join(str(rng.randrange(10**4)) for _ in range(5)),
    ]
    hints = ["token", "secret", "password", "api_key", "access key", "Authorization: Bearer", "auth_token"]
    out = []
    for i in range(n):
        lead = " ".join(word()[:rng.randint(2, 9)] for _ in range(3))
        quote = rng.choice(["", '"', "'"])
        assign = rng.choice([" = ", "=", ": ", " "]) + quote
        if i % 2:
            out.append((f"{lead} {rng.choice(hints)}{assign}", password() if i % 6 == 1 else key(), quote + " ", 1))
        elif i % 6 == 0:
            out.append((f"{lead} {rng.choice(hints)}{assign}", plain(), quote + " ", 0))
        elif rng.random() < 0.25:
            public = "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64])))
            out.append((f"{lead} {rng.choice(['commit', 'sha256', 'md5', 'checksum', 'revision'])}{assign}", public, quote + " ", 0))
        else:
            named = rng.random() < 0.3
            out.append((f"{lead} {rng.choice(hints)}{assign}" if named else f"{lead} ", rng.choice(harmless)(),
                        quote if named else " ", 0))
    return out


def fit_filter(findings: Iterable[tuple[str, str, str, int]] | None = None) -> Forest:
    """A forest that tells credentials from false alarms, from labelled findings held in memory."""
    rows = list(example_findings() if findings is None else findings)
    return Forest(np.array([features(*r[:3]) for r in rows], dtype=float), np.array([r[3] for r in rows], dtype=float))


def find_secrets(docs: DataFrame, judge: Forest, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """Add ``secrets``, an array of structs (``start``, ``length``, ``score``), and ``masked``.

    A run of 16 or more characters that keys are written in is judged wherever it stands, and
    a value of six or more characters of any kind after words such as ``password =``.
    Places count characters from 0; ``masked`` is the text with every secret replaced by a
    mark. All columns of ``docs`` stay, but for earlier ones of these two names. Null texts
    stay null and have no secrets, as empty ones; each row is judged by itself, so repeated
    rows get equal results; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(judge)
    rows = docs.drop("secrets", "masked").select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))
    item = StructType().add("start", LongType()).add("length", LongType()).add("score", DoubleType())
    arrow_item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = batch["text"].to_pylist()
            spots = [(i, a, b) for i, t in enumerate(texts) if t for a, b in candidates(t)]
            table = [features(texts[i][max(0, a - CONTEXT):a], texts[i][a:b], texts[i][b:b + 1]) for i, a, b in spots]
            scores = shared.value.scores(np.array(table, dtype=float)) if table else []
            found = [[] for _ in texts]
            for (i, a, b), score in zip(spots, scores):
                if score >= least:
                    found[i].append({"start": a, "length": b - a, "score": float(score)})
            masked = []
            for text, secrets in zip(texts, found):
                ends = [0, *(s["start"] + s["length"] for s in secrets)]
                starts = [*(s["start"] for s in secrets), None]
                masked.append(text and MASK.join(text[a:b] for a, b in zip(ends, starts)))
            yield pa.record_batch({"row": batch["row"], "secrets": pa.array(found, pa.list_(arrow_item)),
                                   "masked": pa.array(masked, pa.string())})

    schema = rows.select("row").schema.add("secrets", ArrayType(item)).add("masked", "string")
    return rows.mapInArrow(scan, schema).select("row.*", "secrets", "masked")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Each credential found in a document: its place and score."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs, fit_filter()).select("doc_id", F.inline("secrets"))
