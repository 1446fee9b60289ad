"""License labels against a plain phrase search, and notices with changed words."""

from __future__ import annotations

from ledgerflow.llm.licenses import NOTICES, PHRASES, license_labels

from llm.conftest import ODD_TEXTS, prose
from llm.test_decontaminate import words_of


def plain(text):
    words, places, labels = words_of(text), [], set()
    for label, phrase in PHRASES:
        want = phrase.split()
        for at in range(len(words) - len(want) + 1):
            if words[at:at + len(want)] == want:
                places.append(at)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_equal_plain_search(documents):
    line = "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0 "
    texts = [*ODD_TEXTS, line, line * 40 + prose(1, 900) + line, "under the mit", "license cc by", "CC-BY nc cc BY_NC",
             "under the mit license" * 2, "cc by nc " * 500]
    rows = license_labels(documents([*texts, (5, "cc by nc"), (5, "cc by nc"), (None, None)], extra=("row", "n_words"))).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        if row.doc_id not in (5, None):
            assert tuple(row)[1:6] == plain(texts[row.doc_id]), row
            assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
    assert sum(row.doc_id == 5 and row.n_base == 1 for row in rows) == 2


def test_notices_survive_changed_words_and_prose_stays_clean(documents):
    notice = dict((label, text) for label, text in NOTICES)["bsd"].split()
    texts = [" ".join(notice), " ".join([*notice[:6], "and", "also", *notice[6:]]), " ".join(notice[:4]), prose(3, 500)]
    rows = sorted(license_labels(documents(texts)).collect())
    assert [row.labels for row in rows] == ["bsd", "bsd", "", ""] and rows[0].score == 1
    assert rows[3].score == 0
    assert license_labels(documents([])).count() == 0


def test_similar_notices_are_told_apart(documents):
    header = ("under the terms of the GNU {}General Public License as published by the Free Software Foundation; "
              "either version {} of the License, or (at your option) any later version.")
    short = "Licensed under the GNU {}General Public License {}. See the file for details."
    commons = "This work is licensed under a Creative Commons {} International License. Share it as you like."
    wanted = {header.format("", 3): "gpl-3", header.format("", 2): "", header.format("Lesser ", 3): "",
              header.format("Affero ", 3): "", short.format("", "version 3"): "gpl-3", short.format("", "v3.0"): "gpl-3",
              short.format("", "version 2"): "", short.format("Lesser ", "version 3"): "",
              commons.format("Attribution 4.0"): "cc-by", commons.format("Attribution (CC BY) 4.0"): "cc-by",
              commons.format("Attribution 3.0"): "", commons.format("Attribution-NonCommercial 4.0"): "cc-by-nc",
              commons.format("Attribution-ShareAlike 4.0"): "cc-by-sa", commons.format("Attribution-NoDerivatives 4.0"): "",
              commons.format("Attribution-NonCommercial-ShareAlike 4.0"): ""}
    texts = [prose(1, 20) + " " + text + " " + prose(2, 20) for text in wanted]
    rows = license_labels(documents(texts)).collect()
    assert {list(wanted)[row.doc_id]: row.labels for row in rows} == wanted
