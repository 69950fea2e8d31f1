"""Merged teams, sources of mood changes and consent, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.functions import pseudonymize
from pulseboard.operators import identity, merging, metrics
from pulseboard.plans import analytics, changes
from pulseboard.sources import Tables
from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.storage import runs_of

MONDAY = dt.datetime(2025, 1, 6)
WEEK = dt.timedelta(days=7)


def token(spark, pseudonym, team):
    return spark.range(1).select(pseudonymize(F.lit(pseudonym), F.lit(team))).first()[0]


def test_people_and_answers_move_to_the_surviving_team(spark, out_dir):
    rows = {
        "teams": [("Old", "Firm", None), ("Empty", "Firm", None), ("New", "Firm", None), ("Other", "Firm", None)],
        "participants": [
            ("Anna", "Old", "anna@x.de", True, "1"), ("Anna ", "New", " ANNA@x.de", False, "2"),  # one person in both teams
            ("Ben", "Old", "ben@x.de", True, "3"), ("Ben", "New", "other.ben@x.de", True, "4"),  # two people
            ("Cem", "Old", None, True, "5"), ("Dora", "Other", None, True, "6"),
        ],
        "responses": [
            (i, MONDAY, who, team, 3, "passt", 3)
            for i, (who, team) in enumerate([
                (token(spark, "Anna", "Old"), "Old"), (token(spark, "Anna", "Old"), "Old"), (token(spark, "Ben", "Old"), "Old"),
                ("gone", "Old"), (None, "Old"), (token(spark, "Anna", "New"), "New"), (token(spark, "Dora", "Other"), "Other"),
            ])
        ],
        "registrations": [(1, "A", "anna@x.de", "Old", "Anna", "freigegeben", None, None, None), (2, "B", "ben@x.de", "Old", "Ben", "freigegeben", None, None, None)],
        "reminder_log": [(MONDAY, "Old", 2), (MONDAY, "Empty", 0), (MONDAY, None, 1)],
        "roster_history": [(1, "Anna", "Old", MONDAY, None), (2, "Ben", "Old", MONDAY, None), (3, "former", "Old", None, MONDAY)],
    }
    base = f"{out_dir}/tables"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{base}/{name}.parquet")
    merges = spark.createDataFrame([("Old", "New"), ("Empty", "New"), ("New", "New"), ("nobody", "New")], "old_name string, new_name string")
    people = {r.pseudonym: tuple(r)[1:] for r in changes.merge_teams(spark, base, merges, f"{out_dir}/runs").collect()}
    assert people == {
        "Anna": ("Old", "New", token(spark, "Anna", "New"), 2),
        "Ben": ("Old", "Old", token(spark, "Ben", "Old"), 0),
        "Cem": ("Old", "New", token(spark, "Cem", "New"), 0),
    }
    t = Tables(spark, [base, *runs_of(spark, f"{out_dir}/runs")])
    assert {r.team for r in t.teams.collect()} == {"Old", "New", "Other"}
    assert sorted((r.pseudonym, r.team, r.token) for r in t.participants.collect()) == [
        ("Anna", "New", "1"), ("Ben", "New", "4"), ("Ben", "Old", "3"), ("Cem", "New", "5"), ("Dora", "Other", "6"),
    ]
    stored = {r.id: (r.team, r.anon_token) for r in t.responses.collect()}
    anna = ("New", token(spark, "Anna", "New"))
    assert stored == {0: anna, 1: anna, 2: ("Old", token(spark, "Ben", "Old")), 3: ("New", "gone"), 4: ("New", None), 5: anna, 6: ("Other", token(spark, "Dora", "Other"))}
    assert {r.id: r.requested_team for r in t.registrations.collect()} == {1: "New", 2: "Old"}
    assert {(r.team, r.sent_count) for r in t.reminder_log.collect()} == {("Old", 2), ("New", 0), (None, 1)}
    assert {r.id: r.team for r in t.roster_history.collect()} == {1: "New", 2: "Old", 3: "New"}


def test_merges_that_contradict_each_other_are_left_out(spark):
    teams = spark.createDataFrame([(t, None, None) for t in ("a", "b", "c", "d", "Demo-Team")], SCHEMAS["teams"])
    asked = [("a", "b"), ("a", "b"), ("b", "c"), ("d", "c"), ("Demo-Team", "c"), ("a", None), ("c", "c")]
    got = merging.valid_merges(spark.createDataFrame(asked, "old_name string, new_name string"), teams)
    assert sorted(map(tuple, got.collect())) == [("b", "c"), ("d", "c")]


def test_mood_changes_are_split_by_their_source(spark):
    answers = [
        ("x", 0, 2), ("y", 0, 4), ("x", 2, 3), ("z", 2, 5), ("x", 2, 1),  # a week without answers between; x answers twice
        ("x", 3, 3), ("z", 3, 5), ("y", 4, 1), ("y", 5, 9), (None, 5, 3),
    ]
    responses = spark.createDataFrame([(i, MONDAY + w * WEEK, who, "T", mood, None, None) for i, (who, w, mood) in enumerate(answers)], SCHEMAS["responses"])
    got = {(r.week_start - MONDAY.date()).days // 7: tuple(r)[3:] for r in metrics.mood_change_sources(responses).collect()}
    assert got == {2: (1, 1, 1, 1.0, 1.0, 0.0), 3: (2, 0, 0, 0.0, 0.0, 0.0), 4: (0, 1, 2, -3.0, None, None)}
    assert metrics.mood_change_sources(responses.limit(0)).count() == 0


def test_answers_before_consent_are_unproven(spark):
    anna = token(spark, "Anna", "T")
    people = spark.createDataFrame([("Anna", "T", "Anna@x.de ", True, "1"), ("Anna ", "T", "", False, "2"), ("Ben", "Demo-Team", None, True, "3")], SCHEMAS["participants"])
    consents = [(1, None, "anna@X.de", None, None, None, None, MONDAY + WEEK, None), (2, None, "anna@x.de", None, None, None, None, MONDAY, None), (3, None, "", None, None, None, None, MONDAY, None)]
    times = [MONDAY, MONDAY - WEEK, None, MONDAY + WEEK]
    responses = spark.createDataFrame([(i, at, anna, "anywhere", 3, None, None) for i, at in enumerate(times)], SCHEMAS["responses"])
    got = identity.consent_audit(people, spark.createDataFrame(consents, SCHEMAS["registrations"]), responses)
    assert sorted(tuple(r)[0::3] + tuple(r)[4:] for r in got.collect()) == [("Anna", MONDAY, 4, 2), ("Anna ", None, 4, 4)]


def test_mood_change_shuffles_answers_once_and_without_tokens(spark):
    responses = spark.createDataFrame([(1, MONDAY, "a", "T", 3, "passt", 3)], SCHEMAS["responses"])
    plan = metrics.mood_change_sources(responses)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("anon_token" in line for line in shuffles)
    assert sum("_person" in line for line in shuffles) == 1


def test_merge_leaves_answers_of_other_teams_where_they_are(spark, monkeypatch):
    # Made-up answers: 3 of a team that merges, one without a token, and 2,000 of a team that does not.
    teams = ["Old"] * 3 + ["Else"] * 2000 + ["New", None]
    rows = [(i, MONDAY, None if i == 2 else f"t{i}", team, 3, None, None) for i, team in enumerate(teams)]
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in merging.MERGED_TABLES} | {"responses": spark.createDataFrame(rows, SCHEMAS["responses"])}
    merges = spark.createDataFrame([("Old", "New")], "old_name string, new_name string")
    shuffled, whole = [], merging.sift
    monkeypatch.setattr(merging, "sift", lambda *how: shuffled.append(whole(*how)) or shuffled[0])
    moved = merging.merge_teams(merges, merging.place_people(tables["participants"], merges), tables).tables["responses"]
    assert sorted((r.id, r.anon_token, r.team) for r in moved.collect()) == [(i, who, "New" if team == "Old" else team) for i, _, who, team, *_ in rows]
    assert shuffled[0][0].count() < 10
