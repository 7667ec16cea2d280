"""Text operators on small made-up rows: brute-force comparisons, exact spans and odd inputs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentledger.llm import (decontamination, exact_documents, language, lines, mixing, near_documents, near_sets,
                            personal_data, repeated_passages, tool_calls, toxicity, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gone string, copy string"


def table(spark, texts, lang="en", source="a"):
    """Documents with the given texts and two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(k, t, lang, source, len(t or ""), "x", "y") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def prose():
    """Made-up words, the same on every run."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(2000)]
    return lambda n: [rng.choice(vocabulary) for _ in range(n)]


ODD = [None, "", " \n\t", "one", "one", "één 日本語", "x" * 50_000, "a b c\n" * 3]


def edited(words, prose, n):
    out = list(words)
    for k in range(n):
        out[(k * 37 + 11) % len(out)] = prose(1)[0]
    return out


def test_near_duplicates_equal_brute_force(spark, prose):
    base = prose(150)
    texts = [" ".join(edited(base, prose, k % 9)) for k in range(40)] + [" ".join(prose(80)) for _ in range(20)] + ODD
    found = {r.doc_id: r for r in near_documents.near_duplicate_classes(table(spark, texts), 3, 85).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    component = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((component[a], component[b]))
                component = [x if c == y else c for c in component]
    assert [found[k].component_id for k in range(len(texts))] == component
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = {r.doc_id: r for r in exact_documents.exact_duplicate_classes(table(spark, ODD)).collect()}
    assert [rows[k].keep_id for k in range(8)] == [1, 1, 2, 4, 4, 5, 6, 7]
    assert [rows[k].group_size for k in range(8)] == [2, 2, 1, 2, 2, 1, 1, 1]
    assert not exact_documents.exact_duplicate_classes(table(spark, []).where("false")).collect()


def test_embedded_passages_are_found_and_others_left_alone(spark, prose):
    passage = prose(90)
    texts = [" ".join(prose(60) + passage + prose(70)) for _ in range(3)] + [" ".join(prose(200)) for _ in range(5)] + ODD[:4]
    found = repeated_passages.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in found} == {0, 1, 2}
    assert {r.doc_id for r in found if r.kept} == {0}
    for r in found:
        assert texts[r.doc_id].encode()[r.start:r.end].decode() in " ".join(passage)


def test_passages_go_on_over_white_space_and_short_lines(spark, prose):
    rows = lambda n, width: [" ".join(prose(width)) for _ in range(n)]
    indented, verse = "\r\n\r\n    ".join(rows(5, 12)), "\n".join(rows(15, 4))
    headed = "\n\n\n".join(line for pair in zip(rows(4, 2), rows(4, 13)) for line in pair)
    passages = [indented, verse, headed]
    texts = ["\n".join([*rows(2, 30), p, *rows(2, 30)]) for p in passages for _ in range(2)]
    found = {r.doc_id: texts[r.doc_id].encode()[r.start:r.end].decode()
             for r in repeated_passages.repeated_passages(table(spark, texts)).collect()}
    assert found == {k: passages[k // 2] for k in range(6)}


def test_benchmark_items_are_found_despite_edits(spark, prose):
    items = [prose(40) for _ in range(5)]
    texts = [" ".join(prose(50) + items[0] + prose(50)), ", ".join(prose(9) + items[1][:-1] + prose(9)).upper(),
             " ".join(prose(100)), *ODD]
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(9, None), (10, "short")],
                                      "item_id long, text string")
    docs = table(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 2


def test_windows_just_similar_enough_are_found(prose):
    def shingled(text):
        w = words.split_words([" ".join(text).encode()], words.PUNCTUATION)
        return words.shingles(w.hash, w.text, decontamination.WIDTH)[0]

    for k in range(600):
        item = prose(49)
        window = [f"changed{k}" if place == 10 else word for place, word in enumerate(item)]
        index = decontamination.ItemIndex([(k, " ".join(item))])
        assert decontamination.similarity(shingled(item), shingled(window)) >= decontamination.LEAST
        assert index.search(np.append(shingled(window), shingled(prose(9))))


def test_equal_and_similar_lines_keep_their_first_occurrence(spark, prose):
    line = prose(60)
    near = " ".join(line[:-1] + ["changed"])
    texts = ["\n".join([" ".join(line), "own words here"]), "other\n" + near, " ".join(line), None, "", "other end"]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "other", 3: None, 4: "", 5: "other end"}


def test_lines_of_one_long_word_are_compared_whole(spark):
    # Made-up addresses, log records and a Thai text that differ after their first characters.
    texts = ["https://www.example.com/harbour/prices", "https://www.example.org/about-us", '{"timestamp":1,"event":"login"}',
             '{"timestamp":2,"state":"closed"}', "สวัสดีครับวันนี้อากาศดีมาก", "สวัสดีครับวันนี้ฝนตกหนัก"]
    assert {r.text for r in lines.drop_repeated_lines(table(spark, texts)).collect()} == set(texts)
    long = "".join(f"/{k * k}" for k in range(80))
    assert [r.text for r in lines.drop_repeated_lines(table(spark, [long, long + "0"])).collect()] == [long]


@pytest.mark.parametrize("block", [200, near_sets.BLOCK_IDS])
def test_similar_lines_are_linked_among_many_looser_ones(spark, prose, monkeypatch, block):
    monkeypatch.setattr(near_sets, "BLOCK_IDS", block)
    base = prose(40)
    variants = [edited(base, prose, 4 + k % 3) for k in range(400)]
    texts = [" ".join(v) for v in variants] + [" ".join(v[:-1] + ["changed"]) for v in variants[:150]]
    component = {r.doc_id: r.component for r in lines.repeated_lines(table(spark, texts)).collect()}
    assert [k for k in range(150) if component.get(k, -1) != component.get(400 + k)] == []


def test_repeated_lines_equal_brute_force(spark, prose, monkeypatch):
    monkeypatch.setattr(lines, "FREQUENT", 3)
    near = [[" ".join(edited(line, prose, k % 5)) for k in range(6)] for line in (prose(rng) for rng in range(8, 60, 2))]
    pool = [line for family in near for line in family] + ["short", "short", "été", "日本語の行", "\t", ""] * 3
    random.Random(4).shuffle(pool)
    texts = ["\n".join(pool[k:k + 7]) for k in range(0, len(pool), 7)]
    sets, first = [], {}
    for doc, text in enumerate(texts):
        for place, line in enumerate(text.split("\n")):
            if line.strip():
                sets.append(((doc, place), {line[k:k + 12] for k in range(max(1, len(line) - 11))}))
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if both and 100 * both >= 80 * (len(sets[a][1]) + len(sets[b][1]) - both):
                x, y = sorted((component[a], component[b]))
                component = [x if c == y else c for c in component]
    gone = {at for (at, _), k, c in zip(sets, range(len(sets)), component) if k != c}
    found = {(r.doc_id, r.place) for r in lines.repeated_lines(table(spark, texts)).where("not kept").collect()}
    assert found <= gone and len(found) >= 0.95 * len(gone) > 50


def test_links_do_not_depend_on_how_many_families_share_a_task(spark, prose, monkeypatch):
    chains = [prose(45) for _ in range(40)]
    texts = ["\n".join(" ".join(edited(c, prose, 2 * k)) for c in chains) for k in range(4)]
    found = []
    for shared in (1, 1000):
        monkeypatch.setattr(near_sets, "SHARED_TASK", shared)
        found.append([sorted(map(str, of(table(spark, texts)).collect())) for of in (
            repeated_passages.repeated_passages, lambda docs: lines.repeated_lines(docs).select("doc_id", "place", "kept"))])
    assert found[0] == found[1] and all(found[0])


def test_personal_data_spans(spark):
    # Made-up contact data.
    text = "é mail a.b@x.example.com or +1 (555) 010-0000, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111."
    row = personal_data.personal_spans(table(spark, [text])).first()
    assert [(s.kind, text[s.start:s.end]) for s in row.base] == [
        ("email", "a.b@x.example.com"), ("phone", "+1 (555) 010-0000"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert all(not r.base for r in personal_data.personal_spans(table(spark, [None, "", "1" * 40_000, "a." * 20_000])).collect())


def test_votes_that_agree_are_trusted():
    real = personal_data.reliabilities({(1, 1, 1): 50, (0, 0, 0): 50, (1, 1, 0): 5, (0, 1, 0): 5})
    assert real[1, 1, 1] > 0.9 > 0.1 > real[0, 0, 0]


def test_mixture_reaches_its_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), (None, 400)], "source string, size long")
    rates = {r.source: r for r in mixing.source_rates(sizes).collect()}
    # 900 words by weights 3, 1, 2: a is capped at 200, which leaves 700 to share one to two.
    # That would give b 233, so b is capped as well.
    assert [rates[s].target for s in ("a", "b", None)] == pytest.approx([200, 200, 500])
    mixed = mixing.mix_sources(table(spark, ODD))
    assert mixed.columns == [c for c in SCHEMA.replace("string", "").replace("long", "").replace(" ", "").split(",")]
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(table(spark, ODD)).collect()))


def test_language_of_unseen_words(spark):
    rng = random.Random(2)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    parts = {"xx": ["ba", "lo", "mi", "ne"], "yy": ["tch", "krz", "wsk", "ov"]}
    docs = table(spark, [make(parts["xx"]) for _ in range(20)], "xx").unionByName(
        table(spark, [make(parts["yy"]) for _ in range(20)], "yy"))
    model = language.train(docs)
    assert model.predict("lobamine nemiloba")[0] == "xx" and model.predict("ovtchkrzwsk")[0] == "yy"
    assert [model.predict(t) for t in (None, "", "123 !")] == [("und", 0.0)] * 3
    assert language.known_language(table(spark, ["lobami", "12", None]), model).count() == 1


def test_toxicity_learns_from_confirmed_and_unlabelled_texts(spark, prose):
    # "zzbad" stands for an insult.
    texts = [" ".join(prose(40) + (["zzbad"] if k % 4 == 0 else [])) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    docs = table(spark, texts + [None, ""])
    score = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    unseen = range(200, 400)
    assert min(score[k] for k in unseen if k % 4 == 0) > max(score[k] for k in unseen if k % 4)
    assert 0 <= score[400] == score[401] < 0.5


def test_tool_calls_follow_what_they_use(spark):
    # A made-up conversation.
    calls = spark.createDataFrame([
        (1, 1, "b", "add", '{"y": {"$result": "a"}, "x": 1}'), (1, 3, "a", "add", '{"x":2}'), (1, 5, "c", "add", '{"x":"two"}'),
        (1, 6, "d", "add", "{"), (1, 7, "e", "gone", "{}"), (1, 8, "f", "add", '{"x":{"$result":"f"}}'), (1, 9, "g", "add", "{}"),
    ], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 4, "a", "2"), (1, 4, "b", "3")], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", False)],
                                  "name string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert rows["a"].position < rows["b"].position and rows["f"].position == 7
    assert {k: r.problem for k, r in rows.items()} == {"a": None, "b": None, "c": "wrong type", "d": "bad json",
                                                       "e": "unknown tool", "f": "cycle", "g": "missing parameter"}
    assert rows["b"].record == '{"arguments":{"x":1,"y":{"$result":"a"}},"id":"b","name":"add","result":"3"}'


def test_long_conversations_are_numbered_in_turn_order(spark, monkeypatch):
    monkeypatch.setattr(tool_calls, "TURNS_AT_ONCE", 7)
    # Made-up calls: every fifth uses the one before.
    calls = spark.range(100).selectExpr(
        "id % 2 AS conv_id", "nullif(id, 40) AS turn", "'c' || id AS call_id", "'f' AS name",
        "if(id % 5 = 0, '{\"x\":{\"$result\":\"c' || (id - 2) || '\"}}', '{}') AS arguments")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("f", "x", "string", False)], "name string, parameter string, type string, required boolean")
    found = tool_calls.link_tool_calls(calls, results, tools).collect()
    for conv in (0, 1):
        own = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.position)
        level = {f"c{k}": k % 5 == 0 and k >= 2 for k in range(100)}
        expected = sorted((k for k in range(100) if k % 2 == conv), key=lambda k: (level[f"c{k}"], -1 if k == 40 else k))
        assert [r.position for r in own] == list(range(1, 51))
        assert [r.call_id for r in own] == [f"c{k}" for k in expected]
