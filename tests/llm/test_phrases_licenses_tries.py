"""Phrase mining, license detection and the conversation trie against brute-force versions."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

from starloom.llm import licenses, phrases, turntrie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_phrases(rows, least, percent, top):
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    found[lang or "und"][tuple(words[i : i + k])] += 1
    out = []
    for lang, counts in found.items():
        total = sum(n for phrase, n in counts.items() if len(phrase) == 1)
        inside = {part for p, n in counts.items() if len(p) == 3 and n >= least for part in (p[:2], p[1:]) if 100 * n >= percent * counts[part]}
        scored = []
        for p, n in counts.items():
            if len(p) > 1 and n >= least and p not in inside:
                score, k = min((1000000 * n * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -n, left, right, total, -score) for i, (score, n, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


#: Made-up rows: nulls, no words, repeated rows, pieces of one and two words, a very long text, a clashing extra column.
PHRASE_ROWS = [
    *[("en", "New York City is big, New York", 1)] * 6, *[("en", "the new york times;times", 2)] * 5, (None, None, 3), ("fr", "", 4), ("fr", " \t\n,,", 5),
    *[(None, "a b a b a b", 6)] * 4, ("de", "Über das Maß hinaus. " * 3000, 7), ("en", "a\x0bb\x00c d", 8),
]


def test_phrases_on_odd_rows(spark):
    docs = spark.createDataFrame(PHRASE_ROWS, "lang string, text string, n int").repartition(3)
    got = phrases.top_phrases(docs, least=3, top=4).collect()
    assert sorted(tuple(r)[:8] for r in got) == brute_phrases([r[:2] for r in PHRASE_ROWS], 3, 50, 4)
    whole = {(r.lang, r.phrase): r.passage_words for r in got}
    assert whole[("de", "das maß hinaus")] == 4
    assert phrases.top_phrases(docs.limit(0)).count() == 0


def test_phrases_of_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    want = brute_phrases([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 10, 50, 2000)
    assert sorted(tuple(r)[:8] for r in phrases.top_phrases(docs).collect()) == want


def test_license_rules_are_well_formed():
    rules = licenses.stored_rules()
    assert len(rules) >= 200 and all(len(rule) == 3 and all(rule) for rule in rules)
    assert all(keyword in pattern for _, keyword, pattern in rules)


def test_overlapping_detections():
    found = [(0, 10, 5), (2, 8, 7), (2, 8, 1), (5, 20, 9), (0, 10, 6), (30, 31, 0)]
    brute = [d for d in found if not any(e[0] <= d[0] and e[1] >= d[1] and e[2] < d[2] for e in found)]
    assert sorted(licenses.outermost(found)) == sorted(brute) == [(0, 10, 5), (2, 8, 1), (5, 20, 9), (30, 31, 0)]


def test_licenses(spark):
    quoted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    #: Made-up texts with the labels expected in them.
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": ("gpl", "gpl,gpl-3.0"),
        "Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by,cc-by-nc-4.0"),
        "Apache\nLicense — and the MIT-License": ("apache", "apache,mit"),
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ("", "gpl-2.0-with-classpath-exception"),
        quoted: ("", "mit"),
        "Er geht mit uns; this permit licensed nothing": ("", ""),
        "é" * 10 + " gnu general public licenses": ("", ""),
        "word " * 50_000 + "MIT License": ("mit", "mit"),
        "": ("", ""),
    }
    rows = [*enumerate(texts), (98, None), (99, "a mit license mit license"), (99, "a mit license mit license")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, labels string")
    got = licenses.license_report(docs).collect()
    assert len(got) == len(rows) and licenses.license_report(docs.limit(0)).count() == 0
    by_id = {r.doc_id: r for r in got}
    for i, (text, (base, labels)) in enumerate(texts.items()):
        r = by_id[i]
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [k for k in range(len(words)) for p in licenses.PHRASES if words[k : k + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        if "—" not in text:
            assert (r.base_labels, r.labels) == (base, labels), text
        assert (r.score > 0) == bool(r.labels) and 0 <= r.score < 1
    assert (by_id[98].n_words, by_id[98].labels, by_id[98].score) == (0, "", 0)
    assert (by_id[99].n_base, by_id[99].first_word, by_id[99].last_word) == (2, 1, 3)


def brute_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 6
        turns = own.get(c - c % 100, [])[:h] + turns[h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    )


def shared_turns(conversations):
    return Counter(tuple(r) for r in turntrie.trie(turntrie.with_shared_openings(turntrie.turn_names(conversations))).collect())


def test_trie_on_odd_rows(spark):
    #: Made-up turns: nulls, repeated rows, copies, a missing opener, conversations left without turns, one with 70 turns.
    rows = [(c, t, "user" if t % 2 == 0 else None, f"turn {t} {c % 2 if t > 1 else ''}") for c in range(0, 12) for t in range(c % 5 + 1)]
    rows += [(3, None, None, None), (3, 1, "user", "x"), (3, 1, "user", "x"), (None, 1, "user", "lost"), *[(201 + c, 0, "u", "only") for c in range(6)]]
    rows += [(c, t, "user", "é" * (t % 3)) for c in (7, 8) for t in range(70)]
    conversations = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string").repartition(3)
    assert shared_turns(conversations) == brute_trie(rows)
    assert not shared_turns(conversations.limit(0))


def test_trie_of_stored_conversations(spark, odd):
    conversations = spark.read.parquet(f"{odd}/conversations.parquet")
    assert shared_turns(conversations) == brute_trie([tuple(r) for r in conversations.select("conv_id", "turn", "role", "text").collect()])
