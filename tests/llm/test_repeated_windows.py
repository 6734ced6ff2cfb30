"""Repeated passages are removed exactly as a count of all windows says."""

from collections import Counter

from scanvault.llm import blocks
from scanvault.llm.repeated_windows import remove_repeated_windows


def brute(texts, width):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def rows(frame):
    return sorted((r.n_words, r.n_removed, r.kept_text) for r in frame.collect())


def test_matches_a_count_of_all_windows(documents, prose, monkeypatch):
    monkeypatch.setattr(blocks.into_blocks, "__defaults__", (3000,))
    shared, loop = prose(20), "again and " * 30
    texts = [None, "", "  \n", "one", shared, prose(50) + "\n" + shared + "\t" + prose(9), prose(400),
             shared[5:] + " é ß " + prose(30), loop, loop + prose(5), prose(3000), "a\x0bb\x0cc " * 9] + [prose(40)] * 3
    assert rows(remove_repeated_windows(documents(texts), width=7)) == brute(texts, 7)


def test_repeated_and_null_ids_keep_their_rows(documents, prose):
    text = prose(50)
    out = remove_repeated_windows(documents([text, text, "x"], ids=[None, 1, 1]), width=35).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in out) == [(False, 0), (False, 50), (True, 50)]


def test_empty_table_and_clashing_columns(documents, spark):
    assert remove_repeated_windows(documents([])).count() == 0
    odd = documents(["a b"]).selectExpr("doc_id", "text", "1 as _block", "2 as n_words", "3 as hashes", "4 as id")
    assert remove_repeated_windows(odd).columns == ["doc_id", "n_words", "n_removed", "kept_text"]
