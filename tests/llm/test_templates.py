import random

from corpus import prose

from lendwise.llm.templates import find_leaks, short_items

ITEM = "A train leaves Hanoi at 9 and drives 120 km to the coast where Linh waits, how long does Linh wait if the train needs 3 hours?"


def test_changed_values_are_found_and_inconsistent_ones_are_not(spark):
    r = random.Random(4)
    other = ITEM.replace("Hanoi", "Turin").replace("120 km", "95 miles").replace("Linh", "Marta").replace(" 9 ", " 7 ")
    mixed = other.replace("does Marta", "does Paula")
    rows = [(1, f"{prose(r, 30)}. {ITEM} {prose(r, 30)}"), (2, f"{prose(r, 50)} {other} {prose(r, 3)}"), (3, mixed), (4, prose(r, 500)), (5, None), (6, ""), (7, ITEM.upper() * 2000), (None, ITEM), (1, ITEM), (8, "12 13 14 15 " * 50)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(0, ITEM), (0, ITEM), (1, None), (2, ""), (3, "1 2 3 4 5 6 7 8 9"), (None, ITEM), (4, prose(r, 40))], "item_id long, text string")
    found = {(x.doc_id, x.item_id): x for x in find_leaks(docs, items).collect()}
    assert set(found) - {(7, 0)} == {(1, 0), (2, 0)}
    assert not found[1, 0].reworded and found[2, 0].reworded and found[1, 0].coverage > 0.9
    assert find_leaks(docs.limit(0), items).collect() == [] == find_leaks(docs, items.limit(0)).collect()


def test_every_planted_item_is_found(spark):
    r = random.Random(5)
    items = [(i, f"{prose(r, r.randint(12, 60))} {r.randint(2, 99)} {prose(r, 9)}.") for i in range(40)]
    docs = [(i, f"{prose(r, r.randint(0, 90))} {items[i % 40][1]} {prose(r, 40)}" if i % 3 == 0 else prose(r, 150)) for i in range(240)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(i, i % 40) for i in range(0, 240, 3)}


def test_copies_of_items_with_few_ordinary_words_are_found(spark):
    r = random.Random(7)
    items = ["What is 17 times 23 plus 4?", "Add 12 15 18 21 24 27 30 33 36 now", "What is the capital of France?"]
    docs = [f"{prose(r, 20)} {t} {prose(r, 20)}" for t in items] + [f"{prose(r, 9)} What is 18 times 23 plus 4? {prose(r, 9)}", "Add 12 15 18 21 24 27 30 33 37 now"]
    frame = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")
    found = find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((x.doc_id, x.item_id, x.coverage, x.reworded) for x in found) == [(i, i, 1.0, False) for i in range(3)]


def test_short_items_and_longer_names(spark):
    r = random.Random(8)
    question = "On Monday morning Tom buys 5 apples for 3 dollars and then Tom eats 2 of them, so how many apples does Tom have left?"
    docs = spark.createDataFrame([(1, f"{prose(r, 20)} yes {prose(r, 20)}"), (2, question.replace("Tom", "Mary Ann").replace("5", "7"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, question), (3, "Yes, it is"), (4, None)], "item_id long, text string")
    assert [(x.doc_id, x.item_id, x.coverage >= 0.9, x.reworded) for x in find_leaks(docs, items).collect()] == [(2, 2, True, True)]
    assert {x.item_id for x in short_items(items).collect()} == {1, 3, 4}
