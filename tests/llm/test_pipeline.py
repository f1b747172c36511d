"""The whole pipeline on documents with nulls, blank texts, repeated rows and copies.  All texts are made up for the test."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from payscope.llm.corpus_jobs import tokenizer_file


def test_pipeline_on_odd_documents(spark, tmp_path):
    rng = np.random.default_rng(12)
    words = ["sea", "ship", "calm", "home", "wind", "sail", "rope", "harbour", "night", "star", "north", "deck", "storm", "light"]
    prose = [" ".join(rng.choice(words, 80)) for _ in range(120)]
    rows = [(i, text, "en", f"s{i % 2}") for i, text in enumerate(prose)]
    rows += [(200 + i, "  ".join(prose[i].split()), "en", "s0") for i in range(10)]  # copies but for spaces
    rows += [(300 + i, "".join(rng.choice([*"#$%&QXZ!|"], 400)), "en", "s1") for i in range(5)]  # junk
    rows += [(400, None, "en", "s0"), (401, " \n", None, None), (None, "no id at all", None, "s1"), rows[3], rows[3], (402, "word " * 30_000, "de", "s1")]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(100).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert ids.isdisjoint(range(300, 305)) and len(ids & set(range(120))) >= 90
    assert all(len({i, 200 + i} & ids) <= 1 for i in range(10))
    texts, library = {row[0]: row[1] or "" for row in rows}, Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(row.ids) // 4
