"""Template windows and leaks on made-up questions, and on the stored tables by plain search."""

import re

import numpy as np

from shoprisk.llm.decontamination import benchmark_leaks, document_benchmark_leaks, drop_leaks, template_windows

QUESTION = ("On Monday morning a farmer called Alice sells 12 apples for 3 dollars each. Later that day Alice "
            "buys 40 pears, and a friend gives Alice 12 more. How much money does the farmer have left?")
CHANGED = (QUESTION.replace("Alice", "Bob").replace("12", "1,250").replace("40", "7").replace("dollars", "euros"))
MIXED_UP = "Bob".join(QUESTION.split("Alice")[:2]) + "Carla" + "Dora".join(QUESTION.split("Alice")[2:])


def hashes(text):
    return template_windows([text])[2].tolist()


def test_values_do_not_change_a_template():
    assert hashes(QUESTION) == hashes(CHANGED)
    assert hashes(QUESTION) != hashes(QUESTION.replace("farmer", "baker"))
    assert hashes("One two three four five") == hashes("one  two, three\nFour five!")
    assert hashes("École élan été âme île") == hashes("école Élan été âme île".lower())
    assert hashes("ONE TWO THREE I FOUR FIVE") == hashes("one two three i four five")
    assert hashes("1 2 3 4 5 6 7") == hashes(None) == hashes("") == hashes("one two three four") == []


def test_windows_do_not_depend_on_the_texts_beside_them():
    texts = ["", QUESTION, None, "a b c d e f", CHANGED * 3, "x"]
    text, at, window, slots = template_windows(texts)
    for i, t in enumerate(texts):
        alone = template_windows([t])
        for got, want in zip((at, window, slots), alone[1:]):
            assert np.array_equal(got[text == i], want)


def test_leaks_of_made_up_questions(spark):
    rows = [(1, f"Some text before. {QUESTION} And some after."), (2, f"Now. {CHANGED}"),
            (3, MIXED_UP), (4, "nothing of that kind in here at all"), (5, None), (6, ""), (None, QUESTION),
            (7, f"{QUESTION} {CHANGED}"), (7, f"{QUESTION} {CHANGED}"), (8, "word " * 100_000 + QUESTION),
            (9, " ".join(QUESTION.split()[:12]))]
    docs = spark.createDataFrame([(i, t, "w", i) for i, t in rows], "doc_id long, text string, window string, at long")
    items = spark.createDataFrame([(1, QUESTION, 0), (1, QUESTION, 0), (2, None, 0), (3, "too short", 0), (None, QUESTION, 0)],
                                  "item_id long, text string, copy int")
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, items).collect()}
    assert sorted(got) == [(1, 1), (2, 1), (7, 1), (8, 1)]
    assert got[1, 1].changed_values == 0 and got[2, 1].changed_values == 4 and got[1, 1].similarity == 1
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == 6
    assert drop_leaks(docs, items.limit(0)).count() == len(rows)
    assert benchmark_leaks(docs.limit(0), items).count() == 0


def test_leaks_of_the_stored_benchmark_equal_plain_search(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.doc_id, r.item_id) for r in document_benchmark_leaks(spark, root).collect()}

    def plain(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    docs = [(r.doc_id, plain(r.text)) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    items = [(r.item_id, plain(r.text)) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    want = {(d, i) for d, text in docs for i, item in items if item and item in text}
    assert want and got == want


def test_copies_of_questions_that_repeat_a_phrase(spark):
    item = ("Tom buys 3 red apples at the market on the hill. Later that week Tom buys 5 red apples at the market "
            "in town. How many apples does he have now?")
    docs = spark.createDataFrame([(1, f"Before it. {item} After it."), (2, item.replace("5", "8"))], "doc_id long, text string")
    rows = benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.similarity, r.changed_values) for r in rows) == [(1, 1.0, 0), (2, 1.0, 1)]


def test_capitals_elsewhere_in_a_text_do_not_hide_a_copy(spark):
    item = "The baker sold ten loaves. The price was low. How much did the baker earn? How much was left over in the end?"
    docs = spark.createDataFrame([(1, f'He read "The Old House" and asked, "How are you?". {item}')], "doc_id long, text string")
    rows = benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.similarity, r.changed_values) for r in rows] == [(1, 1.0, 0)]


def test_questions_without_a_window_are_found_word_by_word(spark):
    items = ["What is 17 * 24?", "Who wrote Hamlet?", "1 2 3 4 5 6 7 8", "the end", "", "Name it"]
    docs = ["Quiz: what is 17 * 24? Or more?", "What is 18 * 24?", "who wrote\nhamlet", "Who wrote the end of Hamlet?",
            "0 1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7", "Name it. WHO WROTE HAMLET? 408.", "what is", None]
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 1.0, 0), (2, 1, 1.0, 0), (4, 2, 1.0, 0), (6, 1, 1.0, 0)]
