"""Reading raw note folders and appending run statistics."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ledgerflow.operators import training
from ledgerflow.sources.tables import NOTE_COLUMNS, NOTE_SCHEMA, read_table, scan_notes_tree


def test_notes_two_folders_deep_are_read_with_their_columns(spark, tables_root):
    raw = read_table(spark, tables_root, "bank_notes")
    root = tempfile.mkdtemp(prefix="notes-tree-")
    raw.withColumn("extra", raw["ID"] * 2).write.parquet(os.path.join(root, "2021", "06"))
    notes = scan_notes_tree(spark, root)
    assert notes.columns == NOTE_COLUMNS
    assert notes.count() == raw.count()


def test_files_of_a_tree_may_differ_but_for_missing_columns(spark, odd_root, tmp_path):
    raw = read_table(spark, odd_root, "bank_notes").limit(40)
    root = str(tmp_path / "notes")
    raw.withColumn("extra", F.lit(1)).write.parquet(f"{root}/a/b")
    raw.select(*reversed(NOTE_COLUMNS)).withColumn("ID", F.col("ID").cast("decimal(20,0)")).write.mode("append").parquet(f"{root}/a/b")
    raw.write.parquet(f"{root}/a/b/c")
    raw.write.mode("append").parquet(f"{root}/a")
    notes = scan_notes_tree(spark, root)
    assert notes.schema == NOTE_SCHEMA
    assert spark_rows(notes)[1] == spark_rows(raw.select(*NOTE_COLUMNS).unionByName(raw))[1]
    raw.drop("RGSCode").write.mode("append").parquet(f"{root}/a/d")
    with pytest.raises(ValueError, match="RGSCode"):
        scan_notes_tree(spark, root)
    with pytest.raises(ValueError, match="no note files"):
        scan_notes_tree(spark, f"{root}/a/b/c")


def test_notes_table_merge_keeps_latest_versions_and_is_idempotent(spark, odd_root):
    from ledgerflow.sources.notes_table import NotesTable

    raw = read_table(spark, odd_root, "bank_notes")
    table = NotesTable(spark, tempfile.mkdtemp(prefix="notes-store-"))
    older = raw.where(F.col("ExactRGSCode_sysmodified") < "2020")
    table.merge(raw)
    once = spark_rows(table.read())[1]
    table.merge(raw)
    table.merge(older)
    assert spark_rows(table.read())[1] == once
    assert table.read().count() == raw.select("ID").distinct().count()
