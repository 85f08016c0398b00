"""Matching of accidents with incidents, the confidence temperature, and the learned ranking."""

import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from table_helpers import data_dir, duck
from slowlink.operators.matching import match_one_to_one
from slowlink.plans import label_reports, learned_ranking

ORDER = ["distance", "right", "left"]


def in_turn(pairs):
    """Pairs (left, right, distance) kept when taken in order, no member twice."""
    kept, used = set(), set()
    for left, right, d in sorted(pairs, key=lambda p: (p[2], p[1], p[0])):
        if ("l", left) not in used and ("r", right) not in used:
            kept.add((left, right, d))
            used |= {("l", left), ("r", right)}
    return kept


@pytest.mark.parametrize("pairs", [
    [("A", 1, 10.0), ("A", 2, 30.0), ("B", 1, 5.0), ("B", 2, 200.0)],
    [],
    [(f"{i:02}", i + j, float(2 * i + j)) for i in range(12) for j in (0, 1)],  # a long chain
    [(f"{random.Random(i).randrange(20):02}", random.Random(-i).randrange(20),
      float(random.Random(i * 7).randrange(9))) for i in range(150)],
])
def test_matching_takes_pairs_in_order(spark, pairs):
    pairs = list({p[:2]: p for p in pairs}.values())
    df = spark.createDataFrame(pairs, "left string, right int, distance double")
    got = [tuple(r) for r in match_one_to_one(df, "left", "right", ORDER).collect()]
    assert len(got) == len(set(got)) and set(got) == in_turn(pairs)


def temperature(spark, results, answers):
    return label_reports.fit_temperature(
        spark.createDataFrame(results, "event_id int, link_id string, result_score double"),
        spark.createDataFrame(answers, "event_id int, answer_link string")).first()


def test_temperature_of_known_cases(spark):
    two = [(e, link, s) for e in range(4) for link, s in (("a", 1.0), ("b", 0.0))]
    got = temperature(spark, two, [(0, "a"), (1, "a"), (2, "a"), (3, "b")])
    assert got.n_events == 4
    assert all(math.isclose(g, w, abs_tol=5e-6) for g, w in zip(got[1:], (0.91024, 0.56234, 0.62693)))
    shifted = temperature(spark, [(e, k, s + 7) for e, k, s in two],
                          [(0, "a"), (1, "a"), (2, "a"), (3, "b")])
    assert all(math.isclose(g, w, rel_tol=1e-6) for g, w in zip(got, shifted))
    always, never = [(e, "a") for e in range(4)], [(e, "b") for e in range(4)]
    assert math.isclose(temperature(spark, two, always).temperature, 0.05)
    assert math.isclose(temperature(spark, two, never).temperature, 20)
    assert temperature(spark, [(0, "a", 1.0), (1, "b", None)], [(0, "a"), (1, "b")])[:2] == (1, 0.5)
    assert tuple(temperature(spark, [(0, "a", 1.0)], [(0, "c")])) == (0, 0.5, None, None)


def with_incidents(workdir, name, change):
    """A copy of the source folder whose incidents are changed for the test."""
    src, folder = data_dir("sf0.1"), os.path.join(workdir, name)
    os.makedirs(folder)
    for table in ("road_links", "gps_pings", "accidents"):
        os.symlink(f"{src}/{table}.parquet", f"{folder}/{table}.parquet")
    rows = pq.read_table(f"{src}/incidents.parquet")
    changed = change(rows.to_pandas())
    pq.write_table(rows.schema.empty_table().from_pandas(changed, rows.schema, preserve_index=False),
                   f"{folder}/incidents.parquet")
    return folder


def test_learned_ranking(spark, workdir):
    src, day = data_dir("sf0.1"), "2024-03-06"
    rows = learned_ranking.learn_link_ranking(spark, src, f"{workdir}/a").collect()
    events = defaultdict(list)
    for r in rows:
        events[r.event_id].append(r)
    for links in events.values():
        assert math.isclose(sum(r.probability for r in links), 1)
        order = sorted(links, key=lambda r: (-r.probability, r.link_id))
        assert [r.rank for r in order] == list(range(1, len(links) + 1))
    answered = [r.rank for r in rows if r.is_answer]
    assert sum(r <= 5 for r in answered) >= 0.8 * len(events)

    def other_answers(table):
        of_day = table["occur_ts"].str.startswith(day)
        assert of_day.any()
        table.loc[of_day, "link_id"] = table.loc[of_day, "link_id"].to_numpy()[::-1]
        return table

    changed = learned_ranking.learn_link_ranking(
        spark, with_incidents(workdir, "swapped", other_answers), f"{workdir}/b").collect()
    dates = dict(duck(src).sql("SELECT incident_id, occur_ts[:10] FROM incidents").fetchall())
    before, after = ({(r.event_id, r.link_id): r.probability for r in t if dates[r.event_id] == day}
                     for t in (rows, changed))
    assert before and before == after

    one_day = learned_ranking.learn_link_ranking(
        spark, with_incidents(workdir, "one", lambda t: t[t["occur_ts"].str.startswith(day)]),
        f"{workdir}/c").collect()
    sizes = defaultdict(int)
    for r in one_day:
        sizes[r.event_id] += 1
    assert one_day and all(math.isclose(r.probability, 1 / sizes[r.event_id]) for r in one_day)

    ranked = learned_ranking.rank_accidents(spark, src, f"{workdir}/a/model").collect()
    totals = defaultdict(float)
    for r in ranked:
        totals[r.event_id] += r.probability
    assert totals and all(math.isclose(t, 1) for t in totals.values())
    assert len({r.probability for r in ranked}) > 10
