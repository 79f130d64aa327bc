from pyspark.sql import functions as F

from lendwise.operators import moves


def test_long_chains_of_moves_are_settled_in_a_few_rounds(spark, monkeypatch):
    # Made-up moves for the test: 40 copies change between four nearly full shelves, one of which is unknown to the stock.
    calls = [(i, i * 7 % 40, i * 7 % 40 % 3 + 1, (i * i + i // 5) % 4 + 1) for i in range(400)]
    caps = {1: 15, 2: 14, 3: 14}
    where, ok = {thing: start for _, thing, start, _ in calls}, {}
    for call, thing, _, target in calls:
        full = target not in caps or list(where.values()).count(target) >= caps[target]
        ok[call] = target == where[thing] or not full
        if ok[call]:
            where[thing] = target
    rooms = [(place, cap - sum(i % 3 + 1 == place for i in range(40))) for place, cap in caps.items()]
    rounds, cut = [], moves.cut_lineage
    monkeypatch.setattr(moves, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    got = moves.settle_moves(
        spark.createDataFrame(calls, "call_id long, thing long, start long, target long"),
        spark.createDataFrame(rooms, "place long, room long"),
        F.col("target") != F.col("cur"),
    ).collect()
    assert {r.call_id: r.ok for r in got} == ok and 50 < sum(ok.values()) < 350
    assert {r.target for r in got if r.known is False} == {4}
    assert len(rounds) < 40
