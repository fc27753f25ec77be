"""Quarantines: every key lands in exactly one of the clean table and the quarantine."""

from __future__ import annotations

import json

from conftest import duckdb_rows, tables_dir
from patchframe.operators import labels as L
from patchframe.sources.tables import read_table


def test_label_keys_split_between_table_and_quarantine(spark):
    folder = tables_dir("odd")
    good, bad = L.clean_labels(read_table(spark, folder, "cell_labels"))
    good_keys = {r.image_name for r in good.select("image_name").collect()}
    bad_rows = bad.collect()
    bad_keys = {r.image_name for r in bad_rows}
    all_keys = {r[0] for r in duckdb_rows(folder, """
        SELECT DISTINCT regexp_replace(regexp_replace(image_name, '^\\s+|\\s+$', '', 'g'), '\\.[^./]*$', '')
               || lower(regexp_extract(regexp_replace(image_name, '^\\s+|\\s+$', '', 'g'), '\\.[^./]*$'))
        FROM cell_labels""")}
    assert not good_keys & bad_keys
    assert good_keys | bad_keys == all_keys
    assert len(bad_keys) == len(bad_rows) and all(r.reason for r in bad_rows)
