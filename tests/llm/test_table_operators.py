"""Operators on vectors, sources, URLs and messages.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import mixing, quotations, url_templates, vectors


@pytest.mark.parametrize("per_cell", [vectors.PER_CELL, 60])
def test_near_vectors_equal_brute_force(spark, monkeypatch, per_cell):
    monkeypatch.setattr(vectors, "PER_CELL", per_cell)
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base, base + rng.normal(scale=0.05, size=base.shape), base * 3])
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(rows)]
    data += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [1.0, None], 0), (905, [], 0)]
    data += [(910, [1e300] + [0.0] * 15, 1), (911, [1e-300] + [0.0] * 15, 1)]
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(data)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2)
    reach = np.arange(240)
    for _ in range(8):
        reach = np.where(near, reach[None, :], 999).min(1)
    assert [got[i]["n_links"] for i in range(240)] == (near.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(240)] == reach.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 906))
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in (910, 911)] == [(1, 910), (1, 910)]


def test_mix_meets_targets(spark):
    sizes = {"a": 40, "b": 400, "c": 30, None: 90}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(k, s, "word " * (1 + i % 7)) for k, (s, i) in enumerate(rows)] + [(9999, "d", None)], "doc_id int, source string, text string")
    got = mixing.mix(docs, [5, 2, 1]).join(docs, "doc_id").collect()
    total = sum(r["size"] for r in got)
    per = {}
    for r in got:
        assert r["taken"] <= 2 * r["size"]
        per.setdefault(r["source"], [r["source_size"], r["target"], 0])[2] += r["taken"]
    assert sum(target for _, target, _ in per.values()) == pytest.approx(1.5 * total)
    assert all(target <= 2 * size and abs(taken - target) <= 7 for size, target, taken in per.values())
    assert sorted(r["taken"] for r in mixing.mix(docs, [5, 2, 1]).collect()) == sorted(r["taken"] for r in got)
    assert sum(len((r["text"] or "").split()) for r in mixing.mixed(docs, [5, 2, 1]).collect()) == sum(r["taken"] for r in got)
    assert mixing.mix(docs.limit(0), [5, 2, 1]).count() == 0


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.org/es/1?q=1", "https://example.org", None, "no scheme", "x://example.org.evil/es/"]
    urls += [f"http://shop.test/ads/{i}" for i in range(40)] + [f"http://shop.test/doc/{i}" for i in range(40)]
    rules = [("allow", "org/"), ("block", "example.org/es/"), *(("block", f"shop.test/ads/{d}") for d in "123"), *(("allow", f"shop.test/doc/{d}") for d in "123")]
    got = {r["page_id"]: r for r in url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert (got[0]["host"], got[0]["path"], got[0]["rule"], got[0]["verdict"]) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1]["path"] == "" and got[1]["rule"] is None
    assert all((got[i]["host"], got[i]["path"], got[i]["rule"]) == ("", "", None) for i in (2, 3))
    assert got[4]["rule"] is None
    # pages that no rule names follow the labelled ones of their template
    assert (got[5]["rule"], got[5]["verdict"], got[5]["template"]) == (None, "block", "/ads/*")
    assert (got[45]["rule"], got[45]["verdict"], got[45]["template"]) == (None, "allow", "/doc/*")


def test_quotations_rebuild_threads(spark):
    quote = lambda text: "\n".join("> " + line for line in text.split("\n"))
    first = "Shall we meet?\n\nTuesday would suit me."
    second = "Yes.\n\nThey wrote:\n" + quote(first)
    third = "See you then.\n\n" + quote(second)
    short = "Tuesday is bad.\n> tuesday   would suit me."
    rows = [(1, first), (2, second), (3, third), (4, short), (5, "> never seen\nNew topic"), (6, None), (7, ""), (8, first)]
    got = {r["message_id"]: r for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id int, text string")).collect()}
    assert {i: r["parent_id"] for i, r in got.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: None, 8: None}
    assert [got[i]["depth"] for i in range(1, 5)] == [0, 1, 2, 1] and {got[i]["conversation_id"] for i in range(1, 5)} == {1}
    assert [got[i]["text"] for i in (2, 3, 5, 6)] == ["Yes.", "See you then.", "New topic", ""]


def test_quotations_reach_below_lost_messages(spark):
    # mails made up for the test; the third one's answered message is not in the table
    rows = [(1, "Who brings the tent?"), (2, "\n> Who brings the tent?"), (3, "Good.\n> I can.\n>> Who brings the tent?"),
            (4, "See you.\n> \n> > Good.\n> > > I can.\n> > > > Who brings the tent?")]
    got = quotations.link_quotations(spark.createDataFrame(rows, "message_id int, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == {1: None, 2: 1, 3: 1, 4: 3}


def test_common_openings_keep_conversations_apart(spark):
    # conversations made up for the test; all open alike, some replies come much later
    rows = [(10 * c + i, text) for c in range(40) for i, text in enumerate(["Hello", f"Question {c}\n> Hello"])]
    rows += [(1000, "Late\n> Question 3\n> > Hello"), (1001, "Hello\n> Hello")]
    got = {r["message_id"]: r for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id int, text string")).collect()}
    assert all(got[10 * c]["parent_id"] is None and got[10 * c + 1]["parent_id"] == 10 * c for c in range(40))
    assert (got[1000]["parent_id"], got[1000]["conversation_id"], got[1001]["parent_id"]) == (31, 30, 390)


def test_replies_that_quote_only_shared_paragraphs_find_the_last_holder(spark):
    # mails made up for the test
    first, second = "The ferry leaves at nine every morning.", "Please bring your ticket and some warm clothes."
    mails = {n: f"Dear guest {n}\n\n{first}\n\n{second}" for n in range(10, 40)}
    mails |= {50: f"Thanks.\n> {second}", 51: f"We will.\n> {first}\n>\n> {second}", 52: f"Why?\n> Bring no dogs\n>\n> {second}"}
    links = quotations.link_quotations(spark.createDataFrame(list(mails.items()), "message_id long, text string"))
    assert {r["message_id"]: r["parent_id"] for r in links.collect() if r["parent_id"]} == {50: 39, 51: 39}


def test_signatures_do_not_join_conversations(spark):
    # mails made up for the test; message 2, which number 4 answers, is lost
    sign = "\n\nBest regards, Anna"
    notice = "\n\nThis message may hold confidential data, tell us if it reached you by mistake."
    mails = {
        1: f"The boat needs paint before June{sign}", 3: f"Your invoice of May is attached{sign}",
        4: f"Yes, it is.\n> Is the boat ready?\n>\n> Best regards, Anna\n> > The boat needs paint before June\n> >\n> > Best regards, Anna",
        5: f"Who is this?\n> I am new here\n>\n> Best regards, Anna",
        **{n: f"Offer number {n}{notice}" for n in range(10, 40)},
        50: "No, thanks.\n> A lost offer\n>" + notice.replace("\n\n", "\n> "),
    }
    links = quotations.link_quotations(spark.createDataFrame(list(mails.items()), "message_id long, text string"))
    assert {r["message_id"]: r["parent_id"] for r in links.collect() if r["parent_id"]} == {4: 1}
