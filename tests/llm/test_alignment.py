"""Token groups and links against a comparison of all pairs of tokens over whole texts."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scanvault.llm import alignment
from scanvault.llm.alignment import aligned_documents, tokenizer_files


@pytest.fixture(scope="module")
def tokenizers():
    a, b = tokenizer_files()
    a = Tokenizer.from_str(a)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_proto=b)


def spans(tokens):
    """Start and end of each token in bytes."""
    ends = [sum(map(len, tokens[:i])) for i in range(len(tokens) + 1)]
    return list(zip(ends, ends[1:]))


def tokens_of(tokenizers, text):
    """Ids and bytes of both tokenizers, over the whole text at once."""
    a, b = tokenizers
    byte = {t: i for i, t in alignment.byte_level_tokens(a.to_str()).items()}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in ids_b]
    return ids_a, [byte[i] for i in ids_a], ids_b, bytes_b


def expected(tokenizers, texts):
    links, rows = {}, {}
    for doc, text in texts.items():
        rows[doc], links[doc] = [0, 0, 0, ""], []
        if not text:
            continue
        ids_a, bytes_a, ids_b, bytes_b = tokens_of(tokenizers, text)
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links[doc] = [(x, y) for x, (s, e) in zip(ids_a, spans_a) for y, (t, f) in zip(ids_b, spans_b) if s < f and t < e]
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if low < e <= high)
                           for ids, at in ((ids_a, spans_a), (ids_b, spans_b))) for low, high in zip([0, *cuts], cuts)]
        rows[doc] = [len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()]
    counts = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {doc: (*rows[doc][:3], len(found), sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found),
                  rows[doc][3]) for doc, found in links.items()}


def test_groups_and_links_match_a_comparison_of_all_tokens(spark, documents, prose, tokenizers, tmp_path, monkeypatch):
    # made-up text with marks, odd white space, special tokens and characters that one tokenizer spells in bytes
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b\n c \n", "don't re-use ID 12345's\t\tÅngström naïve 日本語 \U0001f600\U0001f9ff",
             "<|endoftext|> <s></s> <0x41> <unk>", "bad ▁ mark", "x\r\n\r\n  y   z  w\x1c \x1cv\x00", "¨ ́e é ﬁ",
             prose(300), prose(3), prose(3), "word" * 3000, "    indented\n        code(x == 1);\n"]
    texts = dict(enumerate([*texts, texts[8], texts[13]]))
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    documents(texts.values()).withColumns({"block": F.lit(1), "pairs": F.lit("clash")}).write.parquet(f"{tmp_path}/documents.parquet")
    out = aligned_documents(spark, str(tmp_path))
    got = {r.doc_id: tuple(r)[1:] for r in out.collect()}
    assert got == expected(tokenizers, texts)
    assert got[10] == (0, 0, 0, 0, 0, 0, "") and got[9][0] > 0


def test_no_documents_give_no_rows(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_documents(spark, str(tmp_path)).count() == 0


def test_null_ids_and_very_long_texts_are_kept(spark, documents, prose, tmp_path):
    long = prose(400_000)
    documents([long, None, "a b", "a b"], ids=[None, None, 3, 3]).write.parquet(f"{tmp_path}/documents.parquet")
    out = aligned_documents(spark, str(tmp_path)).orderBy("n_a").collect()
    assert [r.doc_id for r in out] == [None, 3, 3, None]
    assert out[3].n_links == out[3].n_a + out[3].n_b - out[3].n_groups > 400_000
