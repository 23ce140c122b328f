"""Operators on single texts, against plain versions of the same rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tabrisk.llm import byte_pairs, fingerprints, languages, near_duplicates, private_data, subwords, token_counts, toxicity
from tabrisk.llm.text import shingle_hashes, weighted_terms

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose neighbours decide where pieces start.
TRICKY = ["'", "s", "re", "ve", "ll", "'d", " ", "  ", "\n", "\t", "a", "é", "1", "²", "!", " ", "　", "日本", "😀", "\x1c", "\x00"]


def tricky_texts(n: int, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(TRICKY) for _ in range(draw.randrange(14))) for _ in range(n)]


@pytest.fixture(scope="module")
def known():
    return byte_pairs.Pieces(byte_pairs.read_vocabulary())


@pytest.fixture(scope="module")
def plain_encoder(known):
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=known.ranks, special_tokens={})


def test_ids_equal_those_of_the_split_pattern(known, plain_encoder):
    texts = [*tricky_texts(5000), "", "<|endoftext|>", "a" * 3000 + " " * 2000, "don't we'll 'tis 's"]
    ids, first = known.encode(texts)
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == plain_encoder.encode_ordinary(text), ascii(text)


def test_pieces_merged_together_equal_those_merged_alone(known):
    draw = random.Random(8)
    pieces = [bytes(draw.choices(b"aabeinrst \xc3\xa9\xff", k=draw.randrange(1, 40))) for _ in range(3000)]
    ids, sizes = known.pairs.merge(pieces)
    ends = sizes.cumsum()
    for piece, size, end in zip(pieces, sizes, ends):
        if piece not in known.ranks:
            assert ids[end - size : end].tolist() == byte_pairs.merged(piece, known.ranks)


def test_decoding_gives_the_bytes_back(spark):
    texts = [None, "", *tricky_texts(200), "long " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in rows} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_counts_after_edits_equal_counting_anew(known):
    draw = random.Random(1)
    for text in tricky_texts(150, 5) + ["".join(tricky_texts(60, i)) for i in range(60)]:
        leaves, _ = token_counts._leaves(known, [text])
        tree = token_counts._tree(leaves)
        for _ in range(4):
            start = draw.randint(0, len(text))
            end = min(len(text), start + draw.choice([0, 2, 40]))
            text, tree, _ = token_counts.edited(known, text, tree, start, end, draw.choice(["", " x", "'s", "".join(tricky_texts(50, 9))]))
            assert tree[1].tolist() == [len(text), len(known.encode([text])[0])]


def test_a_small_edit_encodes_a_small_part(spark):
    edit = [(5, 9, "[mask]"), (30_000, 30_004, None)]
    docs = spark.createDataFrame([(1, "some words " * 9000, edit), (2, None, None), (3, "", [(0, 0, "new")])], "doc_id long, text string, edits array<struct<start:int,end:int,replacement:string>>")
    rows = {r["doc_id"]: r for r in token_counts.recount_tokens(token_counts.count_tokens(docs)).collect()}
    again = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(spark.createDataFrame([(i, r["text"]) for i, r in rows.items()], "doc_id long, text string")).collect()}
    assert {i: r["n_tokens"] for i, r in rows.items()} == again
    assert 0 < rows[1]["n_encoded"] < 2000 and rows[2]["n_encoded"] == 0 and rows[3]["text"] == "new"


# Made-up identifiers, of which the card number only passes the checksum.
PRIVATE_PARTS = ["a", "@", "@", ".", "1", "23", "+1", " ", "-", "(", "b.c", "4556737586899855", "999", " dot ", " at ", "five ", "о", "１"]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def holds(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            total = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_plain_identifiers_equal_the_patterns():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice(PRIVATE_PARTS) for _ in range(draw.randrange(16)))
        assert [s[:3] for s in private_data.private_spans(text) if not s[3]] == plain_spans(text), text


@pytest.mark.parametrize(
    "text, kind, hidden",
    [
        ("mail jo.doe (at) site [dot] org now", "email", "jo.doe (at) site [dot] org"),
        ("ask jo at site dot org.", "email", "jo at site dot org"),
        ("jоhn@ехample.com", "email", "jоhn@ехample.com"),
        ("plus one four six nine five five five one two three four", "phone", "plus one four six nine five five five one two three four"),
        ("card ４５５６ 7375 8689 9855!", "card", "４５５６ 7375 8689 9855"),
        ("at 10 dot 0 dot 0 dot 7", "ip", "10 dot 0 dot 0 dot 7"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind, hidden):
    assert [(k, text[a:b]) for k, a, b, disguised in private_data.private_spans(text) if disguised] == [(kind, hidden)]


def test_ordinary_sentences_hold_nothing_private():
    for text in ("See you at noon. It starts at one.", "available at example.com", "one two three", "The dot product at hand", None, ""):
        assert private_data.private_spans(text) == []


def test_long_runs_take_no_quadratic_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "one " * 50_000):
        private_data.private_spans(run)


def test_redaction_masks_and_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "to a@b.example, x", 17, "s"), (2, None, None, None)], "doc_id long, text string, n_chars long, spans string")
    rows = {r["doc_id"]: r for r in private_data.redact(docs).collect()}
    assert rows[1]["text"] == "to [email], x" and rows[1]["n_chars"] == 13 and rows[1]["spans"] == "s" and rows[2]["text"] is None


def test_samples_collide_at_the_generalised_jaccard_similarity():
    draw, errors = random.Random(2), []
    for pair in range(100):  # each with words of its own, since the same words always draw alike
        words = [f"{pair}word{draw.randrange(60)}" for _ in range(150)]
        other = words[: draw.randrange(150)] + [f"{pair}word{draw.randrange(90)}" for _ in range(60)]
        a, b = Counter(words), Counter(other)
        similarity = sum((a & b).values()) / sum((a | b).values())
        one, two = fingerprints.fingerprints([" ".join(words), " ".join(other)])
        errors.append((one == two).mean() - similarity)
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.09


def test_registers_collide_at_the_probability_jaccard_similarity():
    draw, errors = random.Random(4), []
    for _ in range(60):
        a, b = ({draw.randrange(60): draw.choice([1.0, 2.0, 5.0]) for _ in range(40)} for _ in range(2))
        similarity = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys())
        text = np.repeat([0, 1], [len(a), len(b)])
        found = near_duplicates.signatures(text, np.array([*a, *b], np.uint64), np.array([*a.values(), *b.values()]), 2, 400)
        errors.append((found[0] == found[1]).mean() - similarity)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_shingles_are_runs_of_five_words():
    count = lambda text: len(weighted_terms(*shingle_hashes([text]))[0])
    assert [count(t) for t in ("", " \n", "a", "a b c d e", "a b c d e f", "a a a a a a a")] == [0, 0, 1, 1, 2, 1]
    hashes, first = shingle_hashes(["A b  c\nd E f", "x", "b c d e f"])
    assert hashes[1] == hashes[first[2]]


def next_by_id(rows: list[tuple[int, str]]) -> dict[int, str]:
    ordered = sorted(rows, reverse=True)
    return {a[0]: b[1] for a, b in zip(ordered, ordered[1:] + ordered[:1])}


@pytest.mark.parametrize("size", [1, 2, 700])
def test_next_document_follows_by_descending_id(spark, size, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE", 50)
    ids = random.Random(size).sample(range(-(10**12), 10**12), size)
    rows = [(i, f"text {i}") for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next_document(docs, ["text"]).collect()}
    assert got == next_by_id(rows)


def test_likeness_is_the_share_of_equal_samples(spark):
    docs = spark.createDataFrame([("a b c d", "a b c d"), ("a b c d", "w x y z"), (None, "")], "text string, other string")
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(docs), "other", "print")
    assert [r[0] for r in both.select(fingerprints.likeness("fingerprint", "print")).collect()] == [1.0, 0.0, 1.0]


# Made-up sentences in two languages, to learn from.
SENTENCES = {"en": "the weather is nice and we are going to the market with our friends today", "de": "das wetter ist schön und wir gehen heute mit unseren freunden auf den markt"}


def sentences(n: int, seed: int) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    return [(lang, " ".join(draw.choices(SENTENCES[lang].split(), k=12))) for lang in draw.choices(list(SENTENCES), k=n)]


def test_languages_are_learned_and_odd_texts_rejected(spark):
    model = subwords.fit(spark.createDataFrame(sentences(300, 1), "lang string, text string"), "lang")
    fresh = sentences(100, 2) + [("und", None), ("und", ""), ("und", "12 %% !")]
    found = languages.identify_languages(spark.createDataFrame(fresh, "lang string, text string").withColumn("score", F.lit("clash")), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    assert [r["accepted"] for r in found if r["lang"] == "und"] == [False] * 3


def test_counting_features_first_gives_the_same_probabilities(monkeypatch):
    draw = np.random.default_rng(5)
    model = subwords.SubwordClassifier(list("abc"), draw.normal(0, 20, (1 << subwords.FEATURE_BITS, 3)).astype(np.float32), draw.normal(0, 1, 3), 0.0)
    texts = [None, "", "12 %", *(text for _, text in sentences(600, 4)), "a long text " * 2000, "x"]
    plain = model.probabilities(texts)
    monkeypatch.setattr(subwords, "FEW_LABELS", 0)
    assert model.probabilities(texts) == pytest.approx(plain, abs=1e-12)


def test_toxicity_learns_from_pairs_of_words():
    """A text is toxic here if it holds both of two made-up words, each of which is mostly harmless by itself."""
    draw, examples, toxic = random.Random(6), [], []
    for _ in range(3000):
        kind = draw.randrange(4)
        examples.append(np.array(sorted({*draw.sample(range(100, 2000), 12), *([7] if kind & 1 else []), *([8] if kind & 2 else [])})))
        toxic.append(int(kind == 3))
    model = toxicity._train(examples, np.array(toxic), np.ones(3000))
    logits = model.logits(np.array([0, 1, 2, 2]), np.array([7, 8, 7, 8]), 3)
    assert logits[0] < 0 and logits[1] < 0 and logits[2] > 1
    assert np.abs(model.vectors[7] @ model.vectors[8]) > 1


def test_a_word_that_is_neutral_alone_counts_next_to_another():
    """Made-up texts: texts with word 7 are toxic as often as any, but always next to word 8 and never without it."""
    draw, examples, toxic = random.Random(9), [], []
    for i in range(6000):
        mention, insult = i % 10 == 0, i % 100 in (0, 1)
        examples.append(np.array(sorted({*draw.sample(range(100, 2000), 12), *([7] if mention else []), *([8] if insult else [])})))
        toxic.append(int(mention and insult or i % 10 == 5))
    toxic, every = np.array(toxic), np.ones(6000)
    assert toxicity._telling_words(examples, toxic, every, toxic.mean())[[7, 8]].tolist() == [False, True]
    model = toxicity._train(examples, toxic, every)
    logits = model.logits(np.array([0, 1, 2, 2]), np.array([7, 8, 7, 8]), 3)
    assert logits[0] < 0 and logits[1] < 0 and logits[2] > 1
