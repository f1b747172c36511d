"""Byte-level encoding, spelling variants and conversation repair.  All texts and chat turns are made up for the tests."""

import base64
import hashlib
import heapq
import os
import random
import struct
from collections import Counter

import pytest
import tiktoken

from payscope.llm import byte_bpe, chat_repair, spelling

LONG = "word " * 20_000


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def reference():
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path()), special_tokens={})


def test_byte_ids_equal_the_library_and_decode(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 3000)
    rng = random.Random(3)
    odd = ["".join(rng.choice("ab 'sS\n\t\x1c\x85漢é😀Ā0.\x00²") for _ in range(rng.randint(0, 50))) for _ in range(400)]
    rows = [(i, t, 1) for i, t in enumerate([None, "", LONG, "x" * 50_000, "<|endoftext|>", *odd, "same", "same"])] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    library = reference()
    found = byte_bpe.encode_bytes(docs, ranks_path())
    ids = {r.doc_id: r for r in found.collect()}
    decoded = {r.doc_id: r.text for r in byte_bpe.decode_bytes(found, ranks_path()).collect()}
    digests = {r.doc_id: r for r in byte_bpe.byte_token_digests(docs, ranks_path()).collect()}
    assert len(ids) == len(rows)
    for doc_id, text, _ in rows:
        expected = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(expected)}I", *expected)
        assert (ids[doc_id].ids, ids[doc_id].n_tokens, decoded[doc_id]) == (packed, len(expected), text or "")
        assert digests[doc_id].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert digests[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_bytes(docs.limit(0), ranks_path()).count() == 0


def test_ranks_with_gaps_are_refused(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b"b") + b" 2\n")
    with pytest.raises(ValueError):
        byte_bpe.serialized_model(byte_bpe.read_ranks(str(path)))


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(1, 6))): rng.choice([3, 3, 5, 6, 12, 40]) for _ in range(400)}
    words |= {"a" * k: 2 ** k for k in range(1, 20)}  # a long chain of forms
    found = {r.word: r for r in spelling.spelling_variants(
        spark.createDataFrame([*words.items()], "word string, n long")).collect()}
    form, counts = {}, {}
    for word in words:
        beside = [w for w in words if near(word, w)]
        counts[word] = len(beside)
        best = min(beside, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    assert found.keys() == words.keys()
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near) == (form[word], root, words[word], counts[word])
        assert row.form_n == words.get(form[word])


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 2)
    rows = [(1, "Été été, ÉTÉ x2y", "n"), (2, None, "n"), (3, "", "n"), (4, LONG, "n"), (4, LONG, "n"), (None, "Word", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"Été": 1, "été": 1, "ÉtÉ": 1, "x": 1, "y": 1, "word": 40_001}
    assert [(r.word, r.root) for r in spelling.spelling_variants(spelling.common_words(docs, 4)).collect()] == [("word", "word")]
    assert spelling.spelling_variants(spelling.common_words(docs.limit(0))).count() == 0


def brute_repair(turns):
    """The least audit among the cheapest repairs, by searching all edits in the order of cost and audit."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, said, lines = heapq.heappop(queue)
        if (at, said[-1:], len(said) > 1) in done:
            continue
        done.add((at, said[-1:], len(said) > 1))
        due = "a" if said[-1:] == "u" else "u"
        if at == len(turns) and said[-1:] in ("", "a"):
            return faults, cost, audit, "\n".join(lines)
        name = {"a": "assistant", "u": "user"}[due]
        heapq.heappush(queue, (cost + 5, audit + "I", at, said + due, (*lines, f"{name}:")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, said, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (more + 1, audit + "R", at + 1, said + due, (*lines, f"{name}:{text}")))
                if role[:1] == due or (role[:1] == "s" and not said):
                    heapq.heappush(queue, (more, audit + "K", at + 1, said + role[:1], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("block", [1 << 16, 5])
def test_repairs_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(chat_repair, "BLOCK", block)
    rng = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " ", "Why? ", "One. two", "Three."]
    rows = [(c, t * rng.choice([1, 1, 2]), rng.choice(["user", "assistant", "system", "tool", "", "user"]), rng.choice(texts) + "é" * (t % 3 == 5))
            for c in range(120) for t in range(rng.randint(1, 9))]
    rows += [(500, t, "assistant" if t % 2 else "user", f"{t}" + rng.choice(["", "."])) for t in range(60)]
    rows += [(501, None, "user", "First."), (501, None, None, None), (501, None, "user", "First."), (None, 1, "user", "x " * 30_000)]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn int, role string, text string, at string, k int")
    expected = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {900}], "conv_id long")
    found = {r.conv_id: r for r in chat_repair.repair_report(turns, expected).collect()}
    repaired = {}
    for r in chat_repair.repair_conversations(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert found.keys() == {r[0] for r in rows} | {900}
    for conv, row in found.items():
        mine = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text in rows if c == conv)
        faults, cost, audit, said = brute_repair([m[1:] for m in mine])
        assert (row.audit, row.cost) == (audit, cost)
        assert row.repaired_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert "\n".join(repaired.get(conv, [])) == said
        kinds = Counter(faults)
        assert (row.blank, row.duplicate, row.truncated) == (kinds["blank"], kinds["duplicate"], kinds["truncated"])
        numbers = {m[0] for m in mine} - {-1}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
    assert chat_repair.repair_report(turns.limit(0)).count() == 0
