"""Licence templates: exact mandatory wording, optional and replaceable regions."""

import re

import pytest

from chatguard.llm.license_scan import TemplateAutomaton, scan_licenses, words_of
from chatguard.llm.license_templates import TEMPLATES


def matches(templates, text):
    return TemplateAutomaton(templates).scan(words_of(text))


def test_optional_and_replaceable_regions():
    template = [("x", "Use is free [for all [good] people], says {who:3} here")]
    assert matches(template, "USE is free, says here!") == [(0, 0, 5)]
    assert matches(template, "so: use is free for all people says the old owner here and here") == [(0, 1, 11)]
    assert matches(template, "use is free for all good people says us here") == [(0, 0, 10)]
    for text in ("use is free for all bad people says us here", "use is free for says us here", "use is not free says here",
                 "use is free says one two three four here", "use is free says one two three", ""):
        assert matches(template, text) == []


def test_longest_reading_and_overlapping_places_are_found():
    assert matches([("a", "a a"), ("b", "a [a a]")], "a a a") == [(0, 0, 2), (1, 0, 3), (0, 1, 2), (1, 1, 1), (1, 2, 1)]


@pytest.mark.parametrize("faulty", ["[all of it]", "{any:2} of it", "", "of [it", "of it]"])
def test_faulty_templates_are_refused(faulty):
    with pytest.raises(ValueError):
        TemplateAutomaton([("x", faulty)])


def test_every_template_accepts_its_own_wording():
    for number, (label, wording) in enumerate(TEMPLATES):
        full = re.sub(r"\{\w+:\d+\}", "anyone", wording.replace("[", "").replace("]", ""))
        bare = wording
        while "[" in bare:
            bare = re.sub(r"\[[^\[\]]*\]", " ", bare)
        for text in (full, re.sub(r"\{\w+:\d+\}", "", bare)):
            assert (number, 0, len(words_of(text))) in matches(TEMPLATES, text), (label, text)


def test_fixed_phrases_are_found_wherever_their_words_stand(spark):
    phrases = [("x", "cc by cc"), ("y", "under é")]
    texts = [None, "", "...", "CC-BY-CC by cc; under é, UNDER é under É", "cc by", "Cc\x00by\x7fCC " * 2_000, "under é"]
    rows = spark.createDataFrame([(None if i == 2 else 1, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    found = scan_licenses(rows, templates=phrases).collect()
    assert len(found) == len(texts) and found[0].found == "own"
    for text, row in zip(texts, found):
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = {(label, i) for label, phrase in phrases for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()}
        assert {(m.label, m.start) for m in row.licenses.found} == want and len(row.licenses.found) == len(want)
        assert row.licenses.n_words == len(words) and 0 <= row.licenses.covered <= len(words)
    assert found[5].licenses.covered == 6_000
    assert scan_licenses(rows.where("false")).collect() == []
