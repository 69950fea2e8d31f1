"""Whole survey weeks, past headcounts, relinked answers, erasure and shared results, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.functions import pseudonymize
from pulseboard.operators import identity, membership, organisation
from pulseboard.plans import analytics, changes
from pulseboard.sources import Tables
from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.storage import runs_of
from pulseboard.sources.tables import table_path

MONDAY = dt.datetime(2025, 1, 6)
DAY, WEEK = dt.timedelta(days=1), dt.timedelta(days=7)


def tables(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def token(spark, pseudonym, team):
    return spark.range(1).select(pseudonymize(F.lit(pseudonym), F.lit(team))).first()[0]


def test_headcounts_follow_overlapping_periods(spark):
    periods = [
        ("Anna", None, MONDAY + WEEK),  # ends on a Monday: the week that begins then is not touched
        ("Anna", MONDAY - WEEK, MONDAY + 3 * DAY),  # within the first one
        ("Anna", MONDAY + 2 * WEEK + DAY, None),  # back after a week without
        ("Ben", MONDAY + 6 * DAY, MONDAY + 8 * DAY),
        ("Ben", MONDAY + 6 * DAY, MONDAY + 8 * DAY),
        ("Cem", MONDAY + DAY, MONDAY + DAY),  # no time at all
        ("Dora", MONDAY - 500 * WEEK, MONDAY - 400 * WEEK),
    ]
    history = spark.createDataFrame([(i, p, "T", a, b) for i, (p, a, b) in enumerate(periods)], SCHEMAS["roster_history"])
    responses = spark.createDataFrame(
        [(1, MONDAY, "x", "T", 3, None, None), (2, MONDAY, None, "T", 4, None, None), (3, MONDAY, "y", "T", 4, None, None), (4, MONDAY + WEEK, "x", "T", None, None, None), (5, MONDAY + 3 * WEEK, "x", "other", 1, None, None)],
        SCHEMAS["responses"],
    )
    got = sorted(tuple(r) for r in membership.response_rate_weekly(responses, history).collect())
    weeks = [(MONDAY + i * WEEK).date() for i in range(4)]
    assert got == [("T", weeks[0], 2, 3, 1.0), ("T", weeks[1], 1, 0, 0.0), ("T", weeks[2], 1, 0, 0.0), ("T", weeks[3], 1, 0, 0.0)]
    assert membership.response_rate_weekly(responses.limit(0), history).count() == 0


def test_long_periods_take_few_rows(spark):
    history = spark.createDataFrame([(i, f"P{i}", "T", MONDAY - 3000 * WEEK, None) for i in range(20)], SCHEMAS["roster_history"])
    weeks = membership.active_weeks(history, (MONDAY - 2000 * WEEK).date(), MONDAY.date())
    assert weeks.count() == 2001 and weeks.where("active = 20").count() == 2001


def test_tracked_roster_agrees_with_the_active_people(spark):
    people = spark.createDataFrame([("Anna", "T", None, True, None), ("Ben", "T", None, False, None), ("Cem", "T", None, True, None), ("Dora", "T", None, None, None)], SCHEMAS["participants"])
    history = spark.createDataFrame([(5, "Anna", "T", MONDAY, None), (6, "Ben", "T", MONDAY, None), (7, "Ben", "T", None, None), (8, "Cem", "T", None, MONDAY), (9, "gone", "T", MONDAY, None)], SCHEMAS["roster_history"])
    once = membership.track_roster(people, history, MONDAY + WEEK)
    assert {r.pseudonym for r in once.where("deactivated_at is null").collect()} == {"Anna", "Cem"}
    assert once.count() == 6 and once.select("id").distinct().count() == 6
    again = membership.track_roster(people, once, MONDAY + 2 * WEEK)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


def test_histories_stay_linked_after_a_rename(spark, out_dir):
    anna, ghost = token(spark, " Anna ", "Old"), "f" * 64
    base = tables(
        spark, f"{out_dir}/tables",
        teams=[("Old", None, MONDAY), ("Other", None, MONDAY)],
        participants=[("Anna", "Old", "anna@x.de", True, "key"), ("Anna ", "Old", "a2@x.de", False, "key2"), ("Ben", "Other", None, True, "key3")],
        responses=[(1, MONDAY, anna, "Old", 3, "passt", 3), (2, MONDAY, ghost, "Old", 3, "passt", 3), (3, MONDAY, None, "Old", 3, "passt", 3), (4, MONDAY, anna, "Other", 3, "passt", 3)],
        renames=[(1, "team", "Old", " New ", MONDAY), (2, "team", "Nobody", "X", MONDAY)],
        submissions=[(90, MONDAY + DAY, MONDAY + DAY, "key", 5, "passt", 5)],
    )
    before = {r.id: r.pseudonym for r in analytics.audit_checkins(spark, base).collect()}
    got = {r.id: tuple(r)[1:] for r in changes.relink_renamed(spark, base, f"{out_dir}/runs").collect()}
    assert got == {1: ("New", token(spark, "Anna", "New"), True), 2: ("New", ghost, False), 3: ("New", None, False)}
    now = [base, *runs_of(spark, f"{out_dir}/runs")]
    stored = {r.id: (r.team, r.anon_token) for r in Tables(spark, now).responses.collect()}
    assert len(stored) == 4 and stored[4] == ("Other", anna)
    assert {r.id: r.pseudonym for r in analytics.audit_checkins(spark, now).collect()} == before
    assert changes.ingest_checkins(spark, now, f"{out_dir}/runs").count() == 0  # she has answered this week


def test_erasure_spares_tokens_that_others_have(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    anna, ben, old = (token(spark, *who) for who in [("Anna", "T"), ("Ben", "T"), ("Anna", "Former")])
    reg = lambda i, email, team, pseudonym, status: (i, "x", email, team, pseudonym, status, MONDAY, None, None)
    found = {
        "participants": frame("participants", [("Anna", "T", "Anna@x.de ", False, "1"), ("Ben", "T", "ben@x.de", False, "2"), ("Ben ", "T", "other@x.de", True, "3"), ("Cem", "T", None, True, "4")]),
        "registrations": frame("registrations", [reg(1, "ANNA@x.de", "Former", "Anna", "freigegeben"), reg(2, "anna@x.de", "Never", "Anna", "ausstehend"), reg(3, "", "T", "Cem", "freigegeben")]),
        "signups": frame("signups", [(1, MONDAY, "Anna", "anna@x.de", "Anna", ["T"], True), (2, MONDAY, None, None, None, None, None)]),
        "deliveries": frame("deliveries", [("T", "anna@x.de", True), ("T", "anna@x.de", True), ("T", "", False)]),
        "responses": frame("responses", [(i, MONDAY, t, "T", 3, "passt", 3) for i, t in enumerate([anna, anna, ben, old, None, "z"])]),
        "roster_history": frame("roster_history", [(1, "Anna", "Former", None, MONDAY), (2, "Ben", "T", None, None)]),
    }
    requests = spark.createDataFrame([(" anna@X.de",), ("ben@x.de",), ("",), (None,), ("nobody@x.de",)], "email string")
    account, left = identity.erase_people(requests, found)
    got = {(r.email, r.table_name): r.deleted for r in account.collect()}
    assert len(got) == 18 and {k: n for k, n in got.items() if n} == {
        ("anna@x.de", "participants"): 1, ("anna@x.de", "registrations"): 2, ("anna@x.de", "signups"): 1, ("anna@x.de", "deliveries"): 2,
        ("anna@x.de", "responses"): 3, ("anna@x.de", "roster_history"): 1, ("ben@x.de", "participants"): 1,
    }
    assert {name: df.count() for name, df in left.items()} == {"participants": 2, "registrations": 1, "signups": 1, "deliveries": 1, "responses": 3, "roster_history": 1}
    assert all(left[name].columns == found[name].columns for name in found)


def answers(spark, teams: dict[str, int]):
    people = [(team, i) for team, n in teams.items() for i in range(n)]
    rows = [(i, MONDAY, f"{team}{p}", team, 1 + p % 5, "zu_viel", 2) for i, (team, p) in enumerate(people)]
    return spark.createDataFrame(rows, SCHEMAS["responses"]), spark.createDataFrame([(team, "Firm", None) for team in teams], SCHEMAS["teams"])


@pytest.mark.parametrize(
    "teams,want",
    [
        ({"a": 3, "b": 5}, {"a": 3, "b": 5}),
        ({"a": 2, "b": 2, "c": 3}, {"Sonstige": 4, "c": 3}),
        ({"a": 1, "d": 4, "c": 4, "e": 5}, {"Sonstige": 5, "d": 4, "e": 5}),  # c joins, as it comes before d
        ({"Sonstige": 4, "a": 3}, {"Sonstige": 4, "a": 3}),
        ({"a": 2}, {}),
    ],
)
def test_no_figure_rests_on_fewer_than_three_people(spark, teams, want):
    got = organisation.anonymous_report(*answers(spark, teams)).collect()
    assert {r.team_display: r.people for r in got} == want
    assert all(r.company == "Firm" and r.workload_avg == 1 and r.communication_avg == 2 for r in got)


def test_a_survey_week_is_one_run(spark, out_dir, monkeypatch):
    # Made-up sign-ups, approval and check-ins.
    base = tables(
        spark, f"{out_dir}/tables",
        registrations=[(3, "Ben", "ben@x.de", "Firm · Core", "Ben", "ausstehend", MONDAY, None, None), (4, "Eva", "eva@x.de", "Firm · Lab", "Eva", "ausstehend", MONDAY, None, None)],
        signups=[(7, MONDAY, "Anna", "anna@x.de", "Anna", ["", "Firm · Core", None], True), (8, MONDAY, "Cem", "cem@x.de", "Cem", [""], True)],
        approvals=[(3, None), (5, None)],
        participants=[("Dora", "Firm · Core", "dora@x.de", True, "key"), ("Fay", "Empty", None, False, None)],
        submissions=[(90, MONDAY, MONDAY, "key", 4, "passt", 5), (91, MONDAY + DAY, MONDAY, "key", 1, "passt", 5)],
        responses=[(1, MONDAY - WEEK, "x", "Firm · Core", 3, "passt", 5), (2, None, "x", "Gone", 3, "passt", 5)],
    )
    runs = f"{out_dir}/runs"

    def stopped(*_):
        raise RuntimeError("stopped halfway")

    with monkeypatch.context() as patched:
        patched.setattr(changes, "ingest_checkins", stopped)
        with pytest.raises(RuntimeError, match="halfway"):
            changes.survey_week(spark, base, runs)
    assert runs_of(spark, runs) == []

    first = {r.team: tuple(r)[1:] for r in changes.survey_week(spark, base, runs).collect()}
    assert first == {
        "Firm · Core": (MONDAY.date(), 4.0, 5.0, 0.0, 1, 1.0, 1, 2, 1),
        "Firm · Lab": (None, None, None, None, 0, None, 0, 0, 1),
        "Gone": (None, None, None, None, 0, None, 0, 0, 0),
    }
    now = [base, *runs_of(spark, runs)]
    registered = {r.email: (r.id, r.requested_team) for r in Tables(spark, now).registrations.collect()}
    assert registered["anna@x.de"] == (6, "Firm · Core") and len(registered) == 3  # 5 is a number that the approvals name
    again = {r.team: tuple(r)[1:] for r in changes.survey_week(spark, now, runs).collect()}
    assert again == {team: (*row[:6], 0, *row[7:]) for team, row in first.items()}
    later = [base, *runs_of(spark, runs)]
    for name in ("registrations", "participants", "teams", "companies", "responses"):
        assert sorted(map(str, getattr(Tables(spark, later), name).collect())) == sorted(map(str, getattr(Tables(spark, now), name).collect()))


def test_backup_comes_back_with_its_types(spark, out_dir):
    folder = f"{out_dir}/backup"
    files = {  # made-up rows in the app's form
        "pulse_checks": 'id,submitted_at,anon_token,gruppe,stimmung,workload,kommunikation\n1,2025-01-06 09:00:00.123456,abc," Firm · ""A"", B\r\n2 ",4.0,passt,5\n2,,,NULL,,n/a,\n',
        "teilnehmer": "pseudo,gruppe,email,active,token\n Anna ,Firm · A,,True,t\nBen,Lab,b@x.de,,\n",
        "registrierungen": "id,vorname,email,wunschgruppe,pseudo,status,created_at,consented_at,consent_version\n9007199254740993,A,a@x.de,T,P,ausstehend,2025-01-06 09:00:00,,v1.0\n",
        "reminder_log": "sent_at,gruppe,count\n2025-01-06 09:00:00,T,3\n",
        "gruppen": "name,firma,created_at\nLab,,\nFirm · A,,2025-01-06 09:00:00\nX,Own,2025-01-06 09:00:00\n",
    }
    import os

    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = changes.import_backup(spark, folder, f"{out_dir}/runs")
    assert got.schema == SCHEMAS["responses"]
    at = dt.datetime(2025, 1, 6, 9)
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(1, at.replace(microsecond=123456), "abc", ' Firm · "A", B\r\n2 ', 4, "passt", 5), (2, None, None, "NULL", None, "n/a", None)]
    (run,) = runs_of(spark, f"{out_dir}/runs")
    t = Tables(spark, run)
    assert sorted(map(tuple, t.participants.collect())) == [(" Anna ", "Firm · A", None, True, "t"), ("Ben", "Lab", "b@x.de", None, None)]
    assert t.registrations.first().id == 9007199254740993 and t.reminder_log.first().sent_count == 3
    assert {r.company for r in t.companies.collect()} == {"Firm", "Own"}
    assert table_path(run, "teams").endswith("teams.parquet") and t.teams.count() == 3
