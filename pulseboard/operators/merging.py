"""Merge teams into others, with their people, answers and records.

A rename refuses a name that is taken, so a reorganisation needs its own way to
join two teams. Answers are stored under a token made from pseudonym and team name:
whoever moves gets a new token, and their answers move to it. Where two people
of the joined teams use the same pseudonym, a common team would give them one token, so
they stay where they are until one of them takes another name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions import is_demo_team, pseudonymize, strip_ws
from pulseboard.operators.identity import address
from pulseboard.operators.sifting import key_hash, sift

#: Tables that name teams, and so change with a merge.
MERGED_TABLES = ("teams", "participants", "responses", "registrations", "reminder_log", "roster_history")


@dataclass
class Merged:
    """``people``: where everybody of the merged teams is now; ``tables``: all of :data:`MERGED_TABLES` afterwards."""

    people: DataFrame
    tables: dict[str, DataFrame]


def valid_merges(merges: DataFrame, teams: DataFrame) -> DataFrame:
    """The distinct rows of ``merges`` (``old_name, new_name``) that can be carried out together.

    Both teams are tracked and neither is the demo team, a team merges into one
    other team only, and that one does not itself merge into another.
    """
    known = teams.where(~is_demo_team("team")).select("team").distinct()
    asked = merges.select("old_name", "new_name").where("old_name <> new_name").distinct()
    one_target = asked.groupBy("old_name").agg(F.min("new_name").alias("new_name"), F.count("*").alias("_n")).where("_n = 1").drop("_n")
    moving = asked.select(F.col("old_name").alias("new_name")).distinct()
    return (
        one_target.join(known.withColumnRenamed("team", "old_name"), "old_name", "left_semi")
        .join(known.withColumnRenamed("team", "new_name"), "new_name", "left_semi")
        .join(moving, "new_name", "left_anti")
        .select("old_name", "new_name")
    )


def place_people(participants: DataFrame, merges: DataFrame) -> DataFrame:
    """``participants`` of all teams in ``merges``, with ``into``, ``person``, ``moves`` and ``stays``.

    ``into`` is the surviving team and ``person`` the pseudonym without outer white space.
    ``stays`` marks a pseudonym that people with different e-mail addresses use in the
    joined teams; a missing address differs from every other. ``moves`` marks rows that leave their team.
    """
    into = merges.select(F.col("old_name").alias("_team"), F.col("new_name").alias("into")).union(
        merges.select("new_name", "new_name").distinct()
    )
    same_name = Window.partitionBy("into", "person")
    mail = address("email")
    differ = (F.count("*").over(same_name) > F.count(mail).over(same_name)) | (F.min(mail).over(same_name) < F.max(mail).over(same_name))
    members = participants.join(into, F.col("team") == F.col("_team")).drop("_team").withColumn("person", strip_ws("pseudonym"))
    stays = (F.count("*").over(same_name) > 1) & differ
    return members.withColumn("stays", stays).withColumn("moves", (F.col("team") != F.col("into")) & ~F.col("stays"))


def _listed_once(placed: DataFrame, columns: list[str]) -> DataFrame:
    """The roster of the joined teams: one row for each person that moved, the active or else the surviving team's."""
    person = Window.partitionBy("into", "person")
    best = person.orderBy(F.coalesce("active", F.lit(False)).desc(), "moves", "team", "pseudonym")
    team = F.when(F.col("moves"), F.col("into")).otherwise(F.col("team"))
    return (
        placed.withColumns({"_moved": F.max("moves").over(person), "_place": F.row_number().over(best)})
        .where("not _moved or _place = 1")
        .withColumn("team", team)
        .select(*columns)
    )


def _renamed(rows: DataFrame, merges: DataFrame, team: str, staying: DataFrame, person: Column | None = None) -> DataFrame:
    """``rows`` with ``team`` after the merge, except those that match ``staying`` by team and, if given, person."""
    names = merges.select(F.col("old_name").alias("_old"), F.col("new_name").alias("_new"))
    same = F.col(team) == F.col("_at")
    staying = staying.select(F.col("team").alias("_at"), *([F.col("person").alias("_who")] if person is not None else [])).distinct()
    if person is not None:
        same = same & (person == F.col("_who"))
    moved = rows.join(names, F.col(team) == F.col("_old"), "left").join(staying, same, "left")
    return moved.withColumn(team, F.when(F.col("_at").isNull(), F.coalesce("_new", team)).otherwise(F.col(team))).select(*rows.columns)


def merge_teams(merges: DataFrame, placed: DataFrame, tables: dict[str, DataFrame]) -> Merged:
    """Carry out ``merges`` (see :func:`valid_merges`) for ``placed`` people (see :func:`place_people`).

    ``people`` has a row for each roster entry of a merged team: ``pseudonym, team,
    new_team, anon_token, answers``, the last two being its token afterwards and how many answers
    moved to it. Every response is kept. Answers of people who are no longer on the
    roster move under the token they have; those of people who stay do not
    move. A merged team is dropped unless somebody stays in it; its reminders go with it.
    Registrations and past memberships follow their person. Answers are matched by
    (team, token) and counted before they meet the roster, so a busy person does not weigh on that join.
    Where a person's answers go is settled before the answers themselves are shuffled, once; those of other teams are not.
    """
    leaving = placed.where("team <> into")
    staying = leaving.where("stays")
    before, after = pseudonymize("pseudonym", "team"), pseudonymize("pseudonym", F.when(F.col("moves"), F.col("into")).otherwise(F.col("team")))
    people = leaving.select("pseudonym", "team", F.when(F.col("moves"), F.col("into")).otherwise(F.col("team")).alias("new_team"), "moves", before.alias("_before"), after.alias("anon_token"))

    names = merges.select(F.col("old_name").alias("_old"), F.col("new_name").alias("_new"))
    tokens = people.select(F.col("team").alias("_from"), "_before", F.col("anon_token").alias("_after"), F.col("new_team").alias("_to")).distinct()
    responses = tables["responses"]
    theirs, others = sift(responses, key_hash("team"), names, key_hash("_old"))
    answers = theirs.groupBy(F.col("team").alias("_of"), F.col("anon_token").alias("_by")).agg(F.count("*").alias("_n")).join(names, F.col("_of") == F.col("_old"))
    places = answers.join(tokens, (F.col("_of") == F.col("_from")) & (F.col("_by") == F.col("_before")), "left").select(
        "_of", "_by", F.coalesce("_to", "_new").alias("_to"), F.coalesce("_after", "_by").alias("_after")
    )
    moved = theirs.join(places, (F.col("team") == F.col("_of")) & F.col("anon_token").eqNullSafe(F.col("_by")), "left").withColumns(
        {"team": F.coalesce("_to", "team"), "anon_token": F.coalesce("_after", "anon_token")}
    ).select(*responses.columns).unionByName(others)

    counted = people.join(answers, (F.col("team") == F.col("_of")) & (F.col("_before") == F.col("_by")) & F.col("moves"), "left")
    participants, teams = tables["participants"], tables["teams"]
    untouched = participants.join(placed.select(F.col("team").alias("_of")).distinct(), F.col("team") == F.col("_of"), "left_anti")
    gone = merges.select("old_name").join(staying.select(F.col("team").alias("old_name")), "old_name", "left_anti")
    return Merged(
        counted.select("pseudonym", "team", "new_team", "anon_token", F.coalesce("_n", F.lit(0)).cast("long").alias("answers")),
        {
            "teams": teams.join(gone, F.col("team") == F.col("old_name"), "left_anti"),
            "participants": untouched.unionByName(_listed_once(placed, participants.columns)),
            "responses": moved,
            "registrations": _renamed(tables["registrations"], merges, "requested_team", staying, strip_ws("pseudonym")),
            "reminder_log": _renamed(tables["reminder_log"], merges, "team", staying),
            "roster_history": _renamed(tables["roster_history"], merges, "team", staying, strip_ws("pseudonym")),
        },
    )
