"""Packing, repetition, licences, credentials, benchmark items and toxicity on small made-up texts."""

from collections import Counter

import numpy as np
import pytest

from scanvault.llm import near_duplicates, repeated_bytes
from scanvault.llm.decontamination import benchmark_matches, edit_distance
from scanvault.llm.licenses import license_scan
from scanvault.llm.near_duplicates import near_duplicate_classes
from scanvault.llm.packing import WordEncoder, pack, word_vocabulary
from scanvault.llm.repeated_bytes import remove_repeated_bytes
from scanvault.llm.repetition import longest_repeats, repetition_rules
from scanvault.llm.secrets import find_secrets, fit_filter
from scanvault.llm.toxicity import automaton, toxicity_scores


def test_packing_is_gapless_and_keeps_every_id(documents, prose):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(word_vocabulary())
    # made-up text with marks, odd white space and special tokens next to spaces and line breaks
    odd = "It's\n'll e\u0301 \u0301a \u00a8 \u03a3\u0391\u03a3 \u03a3\t\x1cx\u00a0y\r\n <|endoftext|>z  \n\u2028 12'd 'S\n"
    texts = [None, "", "one", prose(300), prose(5), prose(5), odd]
    pieces = pack(documents(texts), word_vocabulary(), length=64).orderBy("sequence_id", "offset").collect()
    place, got = 0, {}
    for p in pieces:
        assert (p.sequence_id * 64 + p.offset, p.length) == (place, len(p.ids) // 4)
        place += p.length
        got.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_words_are_encoded_as_by_the_tokenizer():
    encoder = WordEncoder(word_vocabulary())
    words = ["Word", "word,", "ÀÉîßÿ", "Straße...", "end.)", "ª", "µm", "Ÿ", "ẞ", "don't", "a'", "'s", "a1", "...", "", "日本", "x_y", "e\u0301"]
    encoder.learn(words)
    assert {w: np.frombuffer(ids, "<u4").tolist() for w, ids in encoder.known.items()} == {
        w: encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words}


def test_longest_repeats_match_a_search_of_all_pairs():
    codes = np.random.default_rng(1).integers(0, 3, 60)
    text = codes.tolist()
    best = [max(next((k for k in range(60) if max(i, j) + k >= 60 or text[i + k] != text[j + k]), 60)
                for j in range(60) if j != i) for i in range(60)]
    assert longest_repeats(codes).tolist() == best


def test_repetition_rules_keep_prose_and_drop_loops(documents, prose):
    paragraph = prose(40)
    texts = [None, " \n", prose(200), "spam and eggs " * 40, f"{prose(90)}\n{paragraph}\n{paragraph}\n#$", prose(49)]
    out = {r.doc_id: r.repetition for r in repetition_rules(documents(texts)).collect()}
    assert [out[i].kept for i in range(6)] == [False, False, True, False, False, False]
    assert (out[4].base_failed, out[4].n_dup_lines, out[4].n_symbols, out[4].longest_repeat) == (False, 1, 2, 40)


def test_repeated_bytes_match_a_count_of_all_strings(documents, prose, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 2000)
    shared = prose(12) + " é ß "
    texts = [None, "", "a", shared, prose(300), prose(20) + shared + prose(9), "ab" * 50, prose(60)] + [prose(30)] * 2
    data, width = [(t or "").encode() for t in texts], 20
    seen = Counter(t[i:i + width] for t in data for i in range(len(t) - width + 1))
    want = []
    for i, t in enumerate(data):
        gone = {k for j in range(len(t) - width + 1) if seen[t[j:j + width]] > 1 for k in range(j, j + width)}
        want.append((i, len(t), len(gone), sum(k - 1 not in gone for k in gone),
                     bytes(b for k, b in enumerate(t) if k not in gone)))
    got = remove_repeated_bytes(documents(texts), width=width).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_near_duplicates_group_copies_and_small_changes(documents, prose):
    text = prose(200)
    words = text.split()
    changed = " ".join([*words[:100], "other", *words[101:]])
    texts = [text, prose(200), changed, text, None, "", "a b", "a b"]
    out = {r.doc_id: r.near for r in near_duplicate_classes(documents(texts)).collect()}
    assert [out[i].class_id for i in range(8)] == [0, 1, 0, 0, 4, 4, 6, 6]
    assert sum(n.first for n in out.values()) == 4
    assert [out[i].n_links > 0 for i in range(3)] == [True, False, True]


def test_every_variant_joins_the_text_it_is_similar_to(documents, prose):
    # each variant shares 0.85 of its 5-grams with the first text, but only about 0.72 with another variant
    words = prose(304).split()
    texts = [" ".join(words)]
    for i in range(400):
        places = np.random.default_rng(i).choice(60, 5, replace=False) * 5 + 2
        texts.append(" ".join(f"v{i}" if j in places else w for j, w in enumerate(words)))
    out = near_duplicate_classes(documents(texts)).collect()
    assert {r.near.class_id for r in out} == {0}
    assert next(r.near.n_links for r in out if r.doc_id == 0) == 400


def test_links_within_a_group_are_all_counted(documents, prose):
    words = prose(200).split()
    texts = [" ".join([*words[:i], "other", *words[i + 1:]]) for i in range(20, 180, 20)]
    out = near_duplicate_classes(documents([*texts, texts[0]])).collect()
    assert [r.near.n_links for r in out] == [7] * 9


def test_signatures_of_distinct_texts_are_not_joined_again(documents, prose, monkeypatch):
    seen, whole = [], near_duplicates.packs_and_pairs
    monkeypatch.setattr(near_duplicates, "packs_and_pairs", lambda sets: seen.append(sets) or whole(sets))
    text = prose(50)
    near_duplicate_classes(documents([text, prose(50), text, None]))
    sets, = seen
    assert sets.count() == 2
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_classes_and_links_equal_a_comparison_of_all_pairs(documents, prose):
    rng, texts = np.random.default_rng(4), []
    for size in (6, 12, 40, 150):
        base = prose(size).split()
        for changes in range(25):
            words = list(base)
            for place in rng.choice(size, min(size, changes * size // 150), replace=False):
                words[place] = f"new{rng.integers(50)}"
            texts.append(" ".join(words))
    texts += [prose(30), texts[3], None, prose(40_000)]
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").split() for t in texts)]
    known = {frozenset(g) for g in grams}
    alike = {g: {h for h in known if g != h and len(g & h) >= 0.8 * len(g | h)} for g in known}
    out = {r.doc_id: r.near for r in near_duplicate_classes(documents(texts)).collect()}
    for i, own in enumerate(map(frozenset, grams)):
        group, fresh = {own}, {own}
        while fresh:
            fresh = set().union(*(alike[g] for g in fresh)) - group
            group |= fresh
        assert (out[i].class_id, out[i].n_links) == (min(j for j, g in enumerate(grams) if g in group), len(alike[own]))


def test_benchmark_items_are_found_after_edits(spark, documents, prose):
    item = prose(40)
    words = item.split()
    edited = " ".join([*words[:12], "new", *words[13:25], *words[26:]]).upper()
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    docs = documents([None, "", prose(300), prose(50) + " " + item + ".", prose(9) + "\n" + edited + " " + prose(70)])
    found = benchmark_matches(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.start) for r in found) == [(3, 1, 0, 50), (4, 1, 2, 9)]
    assert edit_distance(np.array([1, 2, 3]), np.array([1, 3, 9, 9])) == 1


def test_short_benchmark_items_are_found_unchanged(spark, documents):
    items = spark.createDataFrame([(1, "Seven times eight?"), (2, "Name the largest moon of Saturn")], "item_id long, text string")
    docs = documents(["x seven times eight y", "seven times nine", "Name the largest moon of Saturn.", "name the largest moon of Mars"])
    assert sorted((r.doc_id, r.item_id, r.item_words) for r in benchmark_matches(docs, items).collect()) == [(0, 1, 3), (2, 2, 6)]


@pytest.mark.parametrize("size", [10, 15, 40, 59, 200])
def test_benchmark_items_are_found_up_to_the_limit_of_edits(spark, documents, prose, size):
    rng, texts = np.random.default_rng(size), []
    item = prose(size).split()
    for _ in range(60):
        words = [[w] for w in item]
        for place in rng.choice(size, size // 5, replace=False):
            words[place] = [[], ["new"], [*words[place], "new"]][rng.integers(3)]
        texts.append(" ".join([prose(20), *(w for part in words for w in part), prose(20)]))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = benchmark_matches(documents(texts), items).collect()
    assert len(found) == 60 and all(r.distance <= size // 5 for r in found)


def test_licences_are_named_and_quoted(documents):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software\n# and "
              "associated documentation files, to deal in the Software without restriction")
    texts = [None, "", "See the MIT License, or mit-license (CC BY)", f"x\n\n# {notice}\n\ny", "Apache licenses"]
    out = {r.doc_id: r for r in license_scan(documents(texts)).collect()}
    assert [out[i].labels for i in range(5)] == ["", "", "cc-by,mit", "mit", ""]
    assert (out[2].n_words, out[2].n_base, out[2].first_word, out[2].last_word) == (9, 3, 2, 7)
    assert (out[3].base_labels, out[3].score, out[3].first_word) == ("", 1.0, None)


@pytest.mark.parametrize("separator", ["\x85", "\u2028", "\u2029"])
def test_licence_places_count_past_unusual_line_ends(documents, separator):
    row = license_scan(documents([f"MIT License one{separator} two three MIT License"])).first()
    assert (row.n_base, row.first_word, row.last_word) == (2, 0, 5)


def test_credentials_are_masked_and_long_words_stay(documents):
    key = "9f3ac0de71b24c85a6e0f19d27b3c48e5d60a7f1"  # made up for this test
    texts = [None, "", f'set token = "{key}" here', "incomprehensibilities and configuration/settings/default.html"]
    out = {r.doc_id: r for r in find_secrets(documents(texts), fit_filter()).collect()}
    assert [out[i].masked for i in range(4)] == [None, "", 'set token = "[SECRET]" here', texts[3]]
    assert [(s.start, s.length) for s in out[2].secrets] == [(13, 40)]


def test_short_credentials_are_masked_where_they_are_assigned(documents):
    # made-up credentials for the test
    texts = ['password = "Tr0ub4dor&3"', 'api_key: "ab12cd34ef56"', "PWD=kU7!pq92x, then", "password: required", "token = response",
             "The password is optional and the secret: nobody knows."]
    out = {r.doc_id: r.masked for r in find_secrets(documents(texts), fit_filter()).collect()}
    assert [out[i] for i in range(6)] == ['password = "[SECRET]"', 'api_key: "[SECRET]"', "PWD=[SECRET], then", *texts[3:]]


@pytest.mark.parametrize("word, edits", [("idiot", 0), ("idjot", 1), ("idot", 1), ("idioot", 1), ("idjjt", 2), ("dog", 0), ("dig", 2)])
def test_automaton_accepts_words_within_one_edit(word, edits):
    steps, ends = automaton(["idiot", "dog"])
    state = 1
    for letter in word.encode():
        state = steps[state, letter]
    assert ends[state] == edits


def test_toxicity_learns_from_labels(spark, documents, prose):
    # made-up abuse for the test
    texts = [prose(30) + (" you idiot, you stupid clown" if i % 2 else "") for i in range(40)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    out = {r.doc_id: r.score for r in toxicity_scores(documents(texts), labels).collect()}
    assert all((out[i] >= 0.5) == bool(i % 2) for i in range(40)) and max(out[40], out[41]) < 0.5
    assert {r.score for r in toxicity_scores(documents(texts), labels.limit(0)).collect()} == {0.0}


def test_toxicity_learns_terms_of_a_rare_language(spark, documents, prose):
    # made-up abuse; one toxic text in thirty is of the rare language
    texts = [prose(30) + (" zub vorlak murnit" if i % 60 == 1 else " you idiot, you stupid clown" if i % 2 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(480)], "doc_id long, toxic int")
    labels = labels.where("toxic = 0 or doc_id % 6 = 1")
    out = {r.doc_id: r.score for r in toxicity_scores(documents(texts), labels).collect()}
    assert all((out[i] >= 0.5) == bool(i % 2) for i in range(480, 600))


def test_empty_tables_give_no_rows(spark, documents):
    none = documents([])
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (pack(none, word_vocabulary()), repetition_rules(none), remove_repeated_bytes(none), license_scan(none),
                near_duplicate_classes(none), benchmark_matches(none, items), find_secrets(none, fit_filter())):
        assert out.count() == 0
