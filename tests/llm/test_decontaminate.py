"""Benchmark decontamination against a plain search."""

from __future__ import annotations

import hashlib
import re

from ledgerflow.llm.decontaminate import contamination, drop_contaminated

from llm.conftest import ODD_TEXTS, prose

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    found = {}
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item, body in items:
            want = words_of(body)
            size = min(13, len(want))
            for k in range(len(want) - size + 1 if size and item is not None else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == want[k:k + size]:
                        hit.update(range(at, at + size))
                        names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        found[doc] = (len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words))
    return found


def test_equals_plain_search(spark, documents):
    items = [(1, prose(1, 40)), (2, prose(2, 13)), (3, "Short item, three"), (4, "mono"), (5, None), (6, "..."),
             (None, "no id"), (7, prose(1, 40)), (10, "the the")]
    parts = prose(1, 40).split()
    texts = [*ODD_TEXTS, prose(3, 700) + " " + " ".join(parts[5:25]).upper() + ", " + prose(4, 30),
             " ".join(parts[:12]), " ".join(parts[:13]), prose(2, 13) * 2, "short ITEM -- three mono",
             prose(5, 300) + " mono", prose(6, 3000) + " " + prose(1, 40)]
    docs = list(enumerate(texts))
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(documents(texts), table).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == plain(docs, items)
    blocks = contamination(documents(texts), table).columns
    assert blocks == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]


def test_blocks_of_the_benchmark_add_up(spark, documents):
    from ledgerflow.llm.decontaminate import benchmark_hits
    items = spark.createDataFrame([(k, prose(k, 20)) for k in range(6)], "item_id long, text string")
    docs = documents([prose(k, 20) + " " + prose(k + 1, 20) for k in range(5)])
    whole = benchmark_hits(docs, items).orderBy("doc_id").collect()
    assert whole == benchmark_hits(docs, items, block_bytes=300).orderBy("doc_id").collect()
    assert [row.hit_items for row in whole] == [[str(k), str(k + 1)] for k in range(5)]


def test_one_block_is_in_memory_at_a_time(spark, documents):
    from ledgerflow.llm.decontaminate import benchmark_hits
    items = spark.createDataFrame([(k, prose(k, 20)) for k in range(6)], "item_id long, text string")
    docs = documents([(1, prose(2, 20)), (1, prose(2, 20)), (None, prose(3, 20)), (2, None), (3, prose(9, 20))], extra=("digest",))
    found = benchmark_hits(docs, items, block_bytes=300)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, benchmark_hits(docs, items).collect()))


def test_filter_keeps_columns_and_clean_rows(spark, documents):
    docs = documents([prose(1, 40), prose(9, 40), None], extra=("hit_words_note", "n_words"))
    kept = drop_contaminated(docs, spark.createDataFrame([(1, prose(1, 40))], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [1, 2]
    empty = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, empty).count() == 3 and contamination(docs.limit(0), empty).count() == 0
