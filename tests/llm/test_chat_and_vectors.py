"""Chat formatting and vector groups.  All conversations and vectors are made up for the tests."""

import hashlib
import os

import numpy as np

from payscope.llm import chat, embedding_dedup


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    odd = ["<|turn|>user<|says|>", "<\\|end|>", " leading and trailing ", "", None, "漢字 😀\n\n", "<|endoftext|></s>[INST]"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)], "x") for c in range(7) for t in range(5)]
    rows += [(None, None, None, None, "x"), (7, 1, "assistant", "same", "x"), (7, 1, "assistant", "same", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns, path)).collect()}
    assert len(found) == 9
    for conv, row in found.items():
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learnt = "".join(text for role, text in said if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0), path)).count() == 0


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 40)
    monkeypatch.setattr(embedding_dedup, "PER_CELL", 10)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    points = np.concatenate([c + rng.normal(size=(25, 16)) * s for c, s in zip(centres, np.linspace(0.05, 0.5, 12))])
    points = np.concatenate([points, points[:3], points[:3]]).astype(np.float32).astype(float)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], []]
    rows += [(1000 + i, v, "x") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, key string")
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(vectors, recall=1.0).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(points))
    for _ in points:
        label = np.minimum(label, np.where(linked, label[None, :], len(points)).min(axis=1))
    assert [found[i].n_links for i in range(len(points))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(points))] == label.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(1000, 1006))
    assert embedding_dedup.embedding_groups(vectors.where("vec_id < 0")).count() == 0


def test_vector_search_reaches_its_recall(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PER_CELL", 60)
    rng = np.random.default_rng(2)
    base = embedding_dedup.unit_length(rng.normal(size=(1500, 32)))
    away = rng.normal(size=base.shape)
    away = embedding_dedup.unit_length(away - (away * base).sum(axis=1)[:, None] * base)
    near = 0.951 * base + np.sqrt(1 - 0.951 ** 2) * away  # partners that are just close enough
    points = np.concatenate([base, near])
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(vectors).collect()}
    n_links = np.array([found[i].n_links for i in range(len(points))])
    linked = points @ points.T >= 0.95
    true_links = linked.sum(axis=1) - 1
    assert (n_links <= true_links).all()
    assert n_links.sum() >= 0.95 * true_links.sum()
    assert all(found[i + 1500].component_id == (i if n_links[i] else i + 1500) for i in range(1500))
