import zlib

import pytest
from pyspark.sql import functions as F

from firelens.llm.slot_sharding import assign_slots, place_records, save_map, slotted
from firelens.session import new_output_dir


@pytest.fixture
def records(docs):
    texts = [None, "", "é" * 50] + [f"text {i} " * (i % 90) for i in range(5000)]
    return texts, slotted(docs(texts, shard=["clash"] * len(texts)))


def loads(rows, shards):
    out = [0] * shards
    for r in rows:
        out[r.shard] += r.size
    return out


def test_shards_are_even_and_places_gapless(records):
    texts, rows = records
    slot_map = assign_slots(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), 7)
    placed = place_records(rows, slot_map).collect()
    assert len(placed) == len(texts)
    for r in placed:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    sizes = loads(placed, 7)
    assert max(sizes) < 1.01 * min(sizes)
    for shard in range(7):
        places = sorted(r.slot for r in placed if r.shard == shard)
        assert places == list(range(len(places)))


def test_a_new_shard_takes_slots_and_the_others_keep_theirs(spark, records):
    rows = records[1]
    sizes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    folder = new_output_dir(spark, "map")
    old = save_map(assign_slots(sizes, 7), folder, 1)
    new = save_map(assign_slots(sizes, 8, old), folder, 2)
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (old, new))
    moved = [s for s in before if before[s] != after[s]]
    assert len(after) == 4096 and len(moved) < 0.2 * 4096
    assert sum(after[s] == 7 for s in moved) > 0.8 * len(moved)
    even = loads(place_records(rows, new).collect(), 8)
    assert max(even) < 1.1 * min(even)


def test_empty_table(docs):
    rows = slotted(docs([]))
    assert place_records(rows, assign_slots(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), 3)).count() == 0
