"""Brute-force comparisons and odd rows for the operators on documents.  All texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from payscope.llm import bpe, components, exact_dedup, lattice_lm, mixing, pii, quality, simhash, token_store

SCHEMA = "doc_id long, text string, lang string, source string, size int, name string, row int"
LONG = "word " * 30_000
TEXTS = [
    (1, "One two three four five.", "en", "a"), (2, "One  two\nthree four five.", "en", "a"), (3, None, None, None),
    (4, "", "en", "b"), (5, " \t\n", "en", "b"), (6, LONG, "fr", "b"), (7, LONG + "x", "fr", "b"), (8, LONG, "fr", "c"),
    (9, "<|endoftext|>İstanbul ΣΑΣ, it's 42!", "de", "c"), (9, "<|endoftext|>İstanbul ΣΑΣ, it's 42!", "de", "c"),
    (None, "no id", "en", None), (10, "One two three four six.", "en", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blank and long texts, repeated rows, and extra columns named like those that the operators use."""
    return spark.createDataFrame([(*row, 1, "x", 2) for row in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def squeezed(text):
    return b"".join((text or "").encode().split())


def test_exact_groups(docs, none):
    found = exact_dedup.exact_groups(docs, block_chars=1000).collect()
    assert len(found) == len(TEXTS)
    sizes = Counter(squeezed(row[1]) for row in TEXTS)
    by_id = {r.doc_id: r for r in found}
    for doc_id, text, *_ in TEXTS:
        assert by_id[doc_id].text_sha256 == hashlib.sha256(squeezed(text)).hexdigest()
        assert by_id[doc_id].group_size == sizes[squeezed(text)]
    assert [by_id[i].keep_id for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [2, 2, 5, 5, 5, 6, 7, 6]
    assert sum(r.kept for r in found) == len(sizes)
    assert exact_dedup.exact_groups(none).count() == 0


def test_exact_copies_are_dropped_with_all_columns(docs):
    left = exact_dedup.drop_exact_copies(docs.where("doc_id < 9"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 6, 7]


def test_repeated_rows_and_null_ids_are_copies_too(docs):
    twice = docs.union(docs)
    left = [r.doc_id for r in exact_dedup.drop_exact_copies(twice).collect()]
    assert sorted(left, key=str) == [10, 2, 5, 6, 7, 9, None]
    near = simhash.drop_near_copies(twice)
    groups = {r.component_id for r in simhash.simhash_groups(docs).collect()}
    assert near.columns == docs.columns
    assert sorted((r.doc_id for r in near.collect()), key=str) == sorted(groups, key=str)


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, none):
    found = simhash.simhash_groups(docs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = next(t for i, t, *_ in TEXTS if i == row.doc_id)
        assert int(row.fingerprint, 16) == brute_fingerprint(text)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[2] == 1 and groups[4] == groups[5] == 3 and groups[7] == groups[8] == 6
    assert simhash.simhash_groups(none).count() == 0


@pytest.mark.parametrize("at_once", [2_000_000, 2000])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, at_once):
    monkeypatch.setattr(simhash, "EXPANDED_AT_ONCE", at_once)
    rng = np.random.default_rng(5)
    values = set()
    for start in rng.integers(0, 2 ** 63, 12).tolist():
        for _ in range(12):
            for bit in rng.integers(0, 64, rng.integers(1, 6)).tolist():
                start ^= 1 << bit
            values.add(start)
    values = np.array(sorted(values), np.uint64)
    masks, _ = simhash._flips(simhash.SHUFFLED_BITS, 2)
    keys = (simhash._top(values, simhash.SHUFFLED_BITS)[:, None] ^ masks).ravel()
    order, owners = np.argsort(keys, kind="stable"), np.repeat(values, len(masks))
    links = [(int(a), int(b)) for pairs in simhash._meetings(keys[order], owners[order], simhash.SHUFFLED_BITS, 2, 4)
             for a, b in pairs]
    close = [(int(a), int(b)) for a in values for b in values if a < b and int(a ^ b).bit_count() <= 4]
    assert links and all((a ^ b).bit_count() <= 4 for a, b in links)
    assert grouped(values.tolist(), links) == grouped(values.tolist(), close)


def grouped(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return sorted(map(sorted, groups.values()))


def test_a_sorted_chain_shrinks_fast(spark, monkeypatch):
    rounds = []
    staged = components.staged
    monkeypatch.setattr(components, "staged", lambda df, job: rounds.append(job) or staged(df, job))
    edges = spark.range(999).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(5000, 5001), (7, 7)], "a long, b long"))
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert set(roots) == {*range(1000), 5000, 5001}
    assert len({roots[i] for i in range(1000)}) == 1 and roots[5000] == roots[5001] != roots[0]
    assert rounds.count("component-edges") <= 20


def test_encoding_equals_the_library(docs, none):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = bpe.encode_documents(docs, path).collect()
    texts = {i: t or "" for i, t, *_ in TEXTS}
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(none, path).count() == 0


def test_words_encoded_together_keep_their_ids(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_BYTES", 20_000)
    path, rng = tokenizer("word_bpe_49k.json"), np.random.default_rng(6)
    library = Tokenizer.from_file(path)
    signs = [*"aAbB'sS<>|.,!1 \n\t;?ßµªÖÿŸ×", "É", "İ", "Σ", "é", "漢", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "\u0301"]
    made_up = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(3000)]
    with open(path, encoding="utf-8") as file:
        coder = token_store.TextEncoder(file.read())
    for start in range(0, len(made_up), 300):
        some = made_up[start:start + 300]
        for text, ids in zip(some, coder.encode(some), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_shards_round_trip(spark, docs, none, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 10_000)
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_store.write_token_shards(docs, path, str(tmp_path / "shards"))
    found = {r.doc_id: r for r in token_store.read_token_shards(spark, str(tmp_path / "shards")).collect()}
    start = 0
    for doc_id, text, *_ in sorted(TEXTS, key=lambda r: r[0] or -1):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_store.END_ID]
        row = found[doc_id]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert doc_id == 9 or row.start == start
        start += len(ids)
    token_store.write_token_shards(none, path, str(tmp_path / "none"))
    assert token_store.read_token_shards(spark, str(tmp_path / "none")).count() == 0


def test_grammar_shortens_and_expands():
    ids = np.tile(np.arange(7, dtype="<u4"), 1000)
    last = np.zeros(len(ids), bool)
    last[[99, len(ids) - 1]] = True
    symbols, ends, rules, rounds = token_store.compress(ids.copy(), last.copy())
    grammar = token_store.Grammar(rules, rounds, token_store.rule_lengths(rules, rounds))
    assert len(symbols) < len(ids) / 4 and (grammar.expand(symbols) == ids).all()
    first = symbols[:np.flatnonzero(ends)[0] + 1]
    assert (grammar.expand(first) == ids[:100]).all()


def test_mix_takes_target_shares(spark, none):
    rows = [(i, "w " * (i % 50), "en", s, 1, "x", 2) for i, s in enumerate(["big"] * 3000 + ["mid"] * 900 + [None] * 100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_copies(docs).select("row.doc_id", "source", "size", "source_size", "target", "copies").collect()
    total = sum(r.size for r in found)
    target = {r.source: r.target for r in found}
    assert sum(target.values()) == pytest.approx(total)
    assert target[None] == 3 * sum(r.size for r in found if r.source is None)
    assert target["mid"] == pytest.approx(2 * target["big"])
    for source, wanted in target.items():
        assert sum(r.size * r.copies for r in found if r.source == source) == pytest.approx(wanted, rel=0.02)
    assert all(0 <= r.copies <= 3 for r in found)
    again = mixing.mix_copies(docs.repartition(5)).select("row.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in found}
    whole = mixing.mixed(docs)
    assert whole.columns == docs.columns and whole.count() == sum(r.copies for r in found)
    assert mixing.mix_copies(none).count() == 0


def test_personal_data(docs, none):
    # Made-up addresses and numbers.
    text = ("Mail a.b@example.org or call +1 (202) 555-0143. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Host "
            "10.0.0.1, not 10.0.0.999. Account DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00.")
    found = [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text)]
    assert found == [("email", "a.b@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (202) 555-0143"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert [s.kind for s in pii.find_spans("phone 202-555-0143")] == ["local_phone"]
    assert pii.find_spans("part 303-555-0143") == []
    assert pii.find_spans("a" * 100_000 + "@" + "1" * 100_000) == []
    assert {len(r.spans) for r in pii.personal_data(docs).collect()} == {0}
    assert pii.personal_data(none).count() == 0


def plain_spans(text):
    """The four basic kinds by regular expressions alone."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(n.lstrip("0")) < 4 and int(n.lstrip("0") or 0) < 256 for n in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m[0])]


def test_basic_kinds_equal_plain_patterns():
    rng = np.random.default_rng(8)
    parts = [*"0123456789....--  +()@a%", "4111 1111 1111 1111", "10.0.0.1", "a@b.c", "+1 202 555 01 43", "4111111111111111"]
    made_up = ["".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(4000)] + ["0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1"]
    for text in made_up:
        found = [(s.kind, s.start, s.end) for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS]
        assert sorted(found) == sorted(plain_spans(text)), text
    assert [(s.kind, s.end) for s in pii.find_spans("0" * 5000 + ".1.1.1")] == [("ip", 5006)]


@pytest.mark.parametrize("number", ["(202) 555-0143", "(202)555-0143", "202-555-0143"])
@pytest.mark.parametrize("around", ["phone {}", "phone ({})", "tel.{}", "phone 7 {} or", "phone (x)-{}"])
def test_local_phones_with_and_without_brackets(number, around):
    text = around.format(number)  # made-up numbers
    assert [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text)] == [("local_phone", number)]


@pytest.mark.parametrize("after", ["", ".", " BIC COBADEFFXXX", " 500 EUR", " I paid", " In May", " A B C D E F G H I J K L M N O"])
@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947",
                                     "MT84 MALT 0110 0001 2345 MTLC AST0 01S"])
def test_accounts_end_where_their_country_says(account, after):
    text = f"IBAN AB12 {account}{after}"  # published sample numbers
    assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == [account]


def test_accounts_side_by_side_and_of_unlisted_countries():
    one, two = "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"
    text = f"{one} {two}"
    assert [text[s.start:s.end] for s in pii.find_spans(text)] == [one, two]
    unlisted = next(f"ZZ{n:02} 1234 5678 9012 3456" for n in range(2, 99) if pii.mod_97(f"ZZ{n:02}1234567890123456"))
    text = f"{unlisted} EUR"
    assert [text[s.start:s.end] for s in pii.find_spans(text)] == [unlisted]


def test_quality_rejects_what_trusted_text_is_not(spark, none):
    rng = np.random.default_rng(3)
    clean = lambda: " ".join(rng.choice(["the", "sea", "was", "calm", "and", "ships", "went", "home"], 60))
    rows = [(i, clean(), "en", "a", 1, "x", 2) for i in range(400)]
    junk = [(1000 + i, "".join(rng.choice(list("#$%&QXZ!|"), 300)), "en", "a", 1, "x", 2) for i in range(20)]
    odd = [(2000, None, "en", "a", 1, "x", 2), (2001, "unbekannt", "de", "a", 1, "x", 2), (2002, "text", None, "a", 1, "x", 2)]
    trusted = spark.range(200).toDF("doc_id")
    found = {r.doc_id: r for r in quality.quality_scores(spark.createDataFrame(rows + junk + odd, SCHEMA), trusted).collect()}
    assert not any(found[1000 + i].kept for i in range(20))
    assert sum(found[i].kept for i in range(400)) >= 380
    assert all(found[i].kept and found[i].perplexity is None for i in (2000, 2001, 2002))
    assert quality.quality_scores(none, trusted).count() == 0


def test_junk_of_common_characters_is_told_from_chinese(spark):
    rng = np.random.default_rng(9)
    words = ["".join(map(chr, rng.integers(0x4E00, 0x4E00 + 900, 2))) for _ in range(400)]  # made-up words
    text = lambda: "".join(rng.choice(words, 150))
    mixed = lambda: "".join(rng.permutation([*"".join(rng.choice(words, 150))]))
    rows = [(i, text(), "zh") for i in range(400)] + [(1000 + i, mixed(), "zh") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.kept for r in quality.quality_scores(docs, spark.range(200).toDF("doc_id")).collect()}
    assert not any(found[1000 + i] for i in range(20)) and sum(found[i] for i in range(400)) >= 380


def test_rare_languages_keep_their_model(spark):
    rng = np.random.default_rng(4)
    prose = lambda n: " ".join(rng.choice(["haf", "og", "skip", "logn", "heim", "var"], n))
    junk = lambda: "".join(rng.choice(list("#$%&QXZ!|"), 300))  # made up for the test
    rows = [(i, "the sea was calm", "en") for i in range(1000)] + [(1000 + i, prose(60), "is") for i in range(12)]
    rows += [(1100 + i, prose(6000), "fo") for i in range(4)] + [(1200 + i, prose(60), "no") for i in range(2)]
    rows += [(2000 + i, junk(), lang) for i, lang in enumerate(["is", "fo", "no"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality.quality_scores(docs, spark.range(2000).toDF("doc_id"), trusted_docs=6).collect()
    assert not any(r.kept for r in found if r.doc_id >= 2000)
    assert all(r.perplexity and r.threshold for r in found)


def test_scores_of_texts(spark, docs, none):
    path, trains = tokenizer("piece_bpe_32k.model"), docs.doc_id < 9
    found = lattice_lm.score_texts(docs, path, trains).collect()
    training = [(t or "").encode().lower().split() + ["end"] for i, t, *_ in TEXTS if i and i < 9]
    counts = Counter(w for words in training for w in words)
    total = sum(counts.values())
    for row in found:
        words = (next(t for i, t, *_ in TEXTS if i == row.doc_id) or "").encode().lower().split() + ["end"]
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.n_tokens, row.train_tokens) == (len(words), total) and row.base_score == pytest.approx(base)
        assert row.n_known == sum(counts[w] > 0 for w in words) and row.score < 0
        assert row.held_out == (row.doc_id is None or row.doc_id >= 9)
    assert lattice_lm.score_texts(none, path, none.doc_id < 9).count() == 0


def test_lattice_sums_over_all_segmentations():
    scores = {"▁": log10(0.1), "a": log10(0.2), "b": log10(0.1), "▁a": log10(0.3), "ab": log10(0.3)}
    scores = {piece: score * np.log(10) for piece, score in scores.items()}
    # ▁|a|b, ▁a|b and ▁|ab
    assert np.exp(lattice_lm.Lattice(scores).log_probability("ab")) == pytest.approx(0.002 + 0.03 + 0.03)
