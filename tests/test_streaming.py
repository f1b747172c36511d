import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from payscope import schema as S


def _split_files(src: str, dest: str, table: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in arrival order, kept aside until released."""
    t = pq.read_table(src)
    n = t.num_rows
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = os.path.join(dest, f"_hold_{table}_{i}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def _release(held: list[str], folder: str, table: str, start: int, stop: int):
    for i in range(start, stop):
        target = os.path.join(folder, f"{table}_{i:03d}.parquet")
        os.replace(held[i], target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def arriving(tmp_path, odd):
    src, held = tmp_path / "arrivals", tmp_path / "held"
    src.mkdir()
    txns = _split_files(f"{odd}/card_txns.parquet", str(held), "card_txns", 3)
    return str(src), txns


def test_jobs_stream_tables_stored_as_folders(spark, sf001, tmp_path):
    from payscope import jobs

    for name in ("card_txns", "merchants", "fraud_alerts"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_monthly_summary, jobs.stream_kpis):
        expected = sorted(map(str, job(spark, sf001).collect()))
        assert expected and sorted(map(str, job(spark, str(tmp_path)).collect())) == expected
