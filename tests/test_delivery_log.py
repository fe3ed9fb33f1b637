"""Deliveries applied to revenue stored in parts, against one row after the other in plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from marquee import jobs
from marquee.plans import delivery_log as DL
from marquee.schemas import REVENUE_CSV_SCHEMA, REVENUE_COLUMNS
from marquee.sources.batches import BatchTables
from marquee.sources.parts import PartedTable
from marquee.sources.revenue_csv import delivered_rows


def replayed(loaded: list[tuple], delivered: list) -> dict:
    held = defaultdict(list)
    for row in loaded:
        held[row[0]].append((row, "revenues_per_day"))
    log = defaultdict(lambda: [0, 0, 0])
    for row in sorted(delivered, key=lambda r: (r.received_at, r.file_name, r.line_number)):
        new = tuple(row[c] for c in REVENUE_COLUMNS)
        old = held[row.id]
        entry = log[row.file_name, old[0][1] if old else None]
        entry[0] += 1
        entry[1] += any(figures != new for figures, _ in old)
        entry[2] += (row.revenue or 0) - sum(figures[3] or 0 for figures, _ in old)
        held[row.id] = [(new, row.file_name)]
    return {key: tuple(entry) for key, entry in log.items()}


def as_dict(log) -> dict:
    rows = log.collect()
    found = {(r.file_name, r.replaces): (r.rows, r.changed, r.revenue_change) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_and_table_and_second_run(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    raw = jobs.raw_tables(spark, data_dir)
    delivered = delivered_rows(raw.revenue_csv).where("id is not null").collect()
    expected = replayed([tuple(r) for r in raw.revenues.select(*REVENUE_COLUMNS).collect()], delivered)
    assert as_dict(jobs.delivery_load_log(spark, data_dir, scratch)) == expected and expected
    merged = Counter(tuple(r) for r in jobs.merge_revenue_deliveries(spark, data_dir).select(*REVENUE_COLUMNS).collect())
    for _ in range(2):
        stored = PartedTable(spark, f"{scratch}/revenues_per_day", "id").read()
        assert Counter(tuple(r) for r in stored.select(*REVENUE_COLUMNS).collect()) == merged
        assert as_dict(jobs.delivery_load_log(spark, data_dir, scratch)) == expected


def test_small_delivery_rewrites_few_parts_and_late_files_change_nothing(spark, sf001, scratch):
    from datetime import datetime

    def lines(name: str, day: int, ids: list[str]):
        rows = [(name, i + 2, f"{x},2024-01-0{day},Made Up,{day},1,Nobody", datetime(2030, 1, day)) for i, x in enumerate(ids)]
        return spark.createDataFrame(rows, REVENUE_CSV_SCHEMA)

    def files() -> dict:
        found = {}
        for folder, _, names in os.walk(table.path):
            found |= {os.path.join(folder, name): os.path.basename(folder) for name in names if name.endswith(".parquet")}
        return found

    table = PartedTable(spark, f"{scratch}/revenue", "id")
    log = BatchTables(spark, f"{scratch}/log", last="replacements")
    revenues = jobs.raw_tables(spark, sf001).revenues
    DL.create_revenue_parts(table, revenues)
    ids = [r.id for r in revenues.where("id rlike '^[^\",]+$'").select("id").distinct().limit(9).collect()] + ["brand-new"]
    before = files()
    first = as_dict(DL.delivery_load_log(table, log, lines("b.csv", 5, ids)))
    after = files()
    assert first["b.csv", None][0] == 1 and first["b.csv", "revenues_per_day"][0] == len(ids) - 1
    assert len({part for file, part in before.items() if file not in after}) <= 10
    # The first file arrives again, together with an older one that was held up.
    assert as_dict(DL.delivery_load_log(table, log, lines("b.csv", 5, ids).union(lines("a.csv", 4, ids)))) == first
    assert files() == after
    # A later file restates the first one.
    assert as_dict(DL.delivery_load_log(table, log, lines("c.csv", 6, ids[:3])))["c.csv", "b.csv"] == (3, 3, 3)
