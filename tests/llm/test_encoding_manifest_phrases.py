"""Encoding, the manifest and phrases against plain rebuilds in Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchform.llm import manifest, packing, phrases, piece_encoding

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, tree string, n bigint, size int"


def frame(spark, rows):
    """Rows of ``doc_id, text, lang, source`` with other columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "x", "y", 1, 2) for i, t, lang, s in rows], DOCUMENTS).repartition(7)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    parts = ["the", "a", "on", "tion", " ", "  ", " ", "\n", ".", "é", "梦", "😀", "--", "=", "▁", "²", "1", "\x00", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", " ", "x" * 3000, "ab " * 20_000, "".join(rng.choices("abcde12", k=50_000)), texts[0], texts[0]]
    return [(i, t, "en", None if i % 7 == 0 else f"s{min(i % 11, 3)}") for i, t in enumerate(texts)]


def test_encoding_equals_the_library_and_round_trips(spark, rows):
    import sentencepiece

    path = packing.default_tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_encoding.encode_documents(frame(spark, rows), path)
    found = {r.doc_id: (r.ids, r.text) for r in piece_encoding.decode_documents(encoded, path).collect()}
    expected = {i: library.encode(t or "") for i, t, *_ in rows}
    assert found == {i: (ids, library.decode(ids) if ids else "") for i, ids in expected.items()}
    assert piece_encoding.encode_documents(frame(spark, rows).limit(0), path).count() == 0


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and each one's siblings from below."""
    beside, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 3):
            for at in range(first, min(first + 3, len(nodes))):
                for leaf in groups[at]:
                    beside[leaf].extend(nodes[i] for i in range(first, min(first + 3, len(nodes))) if i != at)
        groups = [sum(groups[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def test_manifest_equals_a_plain_tree_and_finds_changes(spark):
    def leaf(i, text, lang, source):
        values = [i, source, lang, None if text is None else len(text), text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    # Sources of one, a few and more than a block of documents.
    rows = [(i, None if i % 50 == 0 else f"té {i}\n" + "x" * (i % 3), "en", None if i < 4 else "a" if i == 4 else "b" if i < 900 else "ü") for i in range(1000)]
    docs = frame(spark, rows).withColumn("n_chars", F.length("text"))
    # Every third text of the copies is changed for the test.
    copy = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in manifest.verified_manifest(docs, {"text": copy}, with_versions=True).collect()}
    assert len(found) == len(rows)
    subroots, leaves = {}, {}
    for source in [None, "a", "b", "ü"]:
        members = [r for r in rows if r[3] == source]
        leaves[source] = [leaf(*r) for r in members]
        subroots[source] = plain_tree(leaves[source])
    root, upper = plain_tree([subroots[s][0] for s in subroots])
    for place, source in enumerate(subroots):
        for (i, text, *_), own, beside in zip([r for r in rows if r[3] == source], leaves[source], subroots[source][1]):
            r = found[i]
            assert (r.leaf, r.subroot, r.root) == (own, subroots[source][0], root)
            assert r.proof_sha256 == sha("".join(beside + upper[place]))
            assert r.verified == (i % 3 != 0 or text is None) == (r.folded_root == root)
            assert r.version[-1] == r.folded_root
    assert manifest.verified_manifest(docs.limit(0), {}).count() == 0
    repeated = manifest.verified_manifest(docs.limit(5).unionByName(docs.limit(5)), {}).collect()
    assert len(repeated) == 10 and all(r.verified for r in repeated)


def plain_phrases(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    result = []
    for lang in totals:
        f = {w: n for (x, w), n in counts.items() if x == lang and n >= least}
        best = []
        for words, a in f.items():
            if len(words) < 2 or any(100 * b >= 50 * a for w, b in f.items() if len(w) > len(words) and words in (w[:2], w[1:])):
                continue
            score, k = min((1_000_000 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words)))
            best.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("bits,stretch", [(63, phrases.STRETCH), (9, phrases.STRETCH), (63, 150)])
def test_phrases_equal_plain_counts(spark, bits, stretch):
    rng = random.Random(5)
    words = ["New", "York", "city", "the", "of", "é", "Ärger", "x\x1cy", "10", "a" * 200, "hall", "-"]
    texts = ["".join(rng.choice(words[: rng.choice([4, 8, 12])]) + rng.choice([" "] * 8 + ["\t", ". ", "\n", ",", "  "]) for _ in range(rng.randint(1, 80))) for _ in range(300)]
    rows = [(i, t, ["en", "de", None][i % 3], "s") for i, t in enumerate([*texts, None, "", " . ", "new york " * 400])]
    found = phrases.collocations(frame(spark, rows), top=40, bits=bits, stretch=stretch).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 10, 40)
    if bits == 63 and stretch > 150:
        assert phrases.collocations(frame(spark, rows).limit(0)).count() == 0
