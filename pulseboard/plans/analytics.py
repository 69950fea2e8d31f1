"""Read-only analytic jobs over a folder of pulse tables.

Each job takes a SparkSession and the folder holding the tables, reads what it
needs with explicit schemas and returns a lazy DataFrame. Reporting moments are
keyword parameters; their defaults are the moment the dashboards report on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.constants import DEFAULT_LOOKBACK_WEEKS
from pulseboard.functions import pseudonymize as anon_token_of
from pulseboard.functions import (
    company_of,
    company_prefix,
    iso_week_label,
    is_valid_email,
    is_valid_name,
    week_label,
    week_start,
)
from pulseboard.operators import directory, identity, membership, metrics, organisation
from pulseboard.sources import Folders, Tables
from pulseboard.operators import checkins
from pulseboard.operators import registrations
from pulseboard.operators import reminders
from pulseboard.operators import maintenance
from pulseboard.operators import engagement

# Moment the organisation dashboard reports on.
REPORT_AS_OF = "2025-01-13 00:00:00"


def weekly_team_metrics(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Per team and Monday week over all history: mean mood, communication, workload score, answers."""
    return metrics.weekly_team_metrics(Tables(spark, base_dir).responses)


def team_kpis(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Each team's latest observed week with deltas from its previous observed week."""
    return metrics.team_kpis(Tables(spark, base_dir).responses)


def team_dashboard(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Team dashboard cards for every team: KPIs, severity, trend arrow and display texts."""
    return metrics.team_dashboard(Tables(spark, base_dir).responses)


def workload_band(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Workload label and severity for every team-week, raw and as the gauge shows it."""
    return metrics.workload_band(Tables(spark, base_dir).responses)


def week_labels(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Each response's week start, heatmap week label and ISO-year week label."""
    r = Tables(spark, base_dir).responses.where(F.col("submitted_at").isNotNull())
    return r.select(
        "id",
        "submitted_at",
        week_start("submitted_at").alias("week_start"),
        week_label("submitted_at").alias("week_label"),
        iso_week_label("submitted_at").alias("iso_week_label"),
    )


def enrich_responses(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Responses of tracked teams with their resolved company."""
    t = Tables(spark, base_dir)
    return organisation.enrich_responses(t.responses, t.teams)


def filter_lookback(spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF, weeks: int | None = 4) -> DataFrame:
    """Responses submitted within ``weeks`` x 7 days before ``as_of`` (no upper bound)."""
    return organisation.filter_lookback(Tables(spark, base_dir).responses, as_of, weeks)


def _collapsed(t: Tables, as_of: str, weeks: int | None, company: str | None) -> DataFrame:
    return organisation.fold_small_teams(organisation.org_stats(t.responses, t.teams, as_of, weeks, company))


def collapse_small_teams(
    spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF, weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """Display name of each team in the organisation view; small teams fold into one bucket."""
    t = Tables(spark, base_dir)
    return organisation.answer_counts(organisation.org_stats(t.responses, t.teams, as_of, weeks, company))


def team_comparison(
    spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF, weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """Mean mood per display team, ranked lowest first."""
    return organisation.team_comparison(_collapsed(Tables(spark, base_dir), as_of, weeks, company))


def mood_heatmap(
    spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF, weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """Heatmap cells: mean mood per display team and week label (long form)."""
    return organisation.mood_heatmap_cells(_collapsed(Tables(spark, base_dir), as_of, weeks, company))


def team_trends(
    spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF, weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """Mood change between each display team's last two observed weeks."""
    return organisation.team_trends(_collapsed(Tables(spark, base_dir), as_of, weeks, company))


def early_warning(
    spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF, weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """The display team with the worst recent mood trend and its warning level."""
    return organisation.early_warning(organisation.team_trends(_collapsed(Tables(spark, base_dir), as_of, weeks, company)))


def response_rate(
    spark: SparkSession, base_dir: Folders, as_of: str = "2025-01-01 00:00:00", weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """Per team with active participants: last-7-day answers over active headcount, capped at 1."""
    t = Tables(spark, base_dir)
    return organisation.org_response_rate(t.responses, t.teams, t.participants, as_of, weeks, company)


def org_dashboard_summary(
    spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF, weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """Per display team: mean mood, answers, last-two-weeks trend and warning level (no writes)."""
    return organisation.org_dashboard(_collapsed(Tables(spark, base_dir), as_of, weeks, company))


def company_weekly_metrics(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Weekly means per company and for the whole organisation."""
    t = Tables(spark, base_dir)
    return metrics.company_weekly_metrics(t.responses, t.teams)


def weekly_participation(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Distinct respondents per team and week against the current active headcount."""
    t = Tables(spark, base_dir)
    return metrics.weekly_participation(t.responses, t.participants)


def approx_weekly_respondents(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """HyperLogLog estimate of distinct respondents per team and week."""
    return metrics.approx_weekly_respondents(Tables(spark, base_dir).responses)


def approx_mood_quantiles(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Mood quartiles per company over all history."""
    t = Tables(spark, base_dir)
    return metrics.mood_quartiles(t.responses, t.teams)


def active_headcount(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Active participants per team."""
    return directory.active_headcount(Tables(spark, base_dir).participants)


def company_overview(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Every company with its team count and whether it may be deleted."""
    t = Tables(spark, base_dir)
    return directory.company_overview(t.companies, t.teams)


def team_overview(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Every non-demo team with stored company, participant count and deletability."""
    t = Tables(spark, base_dir)
    return directory.team_overview(t.teams, t.participants)


def teams_by_company(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Company to sorted team list for the sign-up picker."""
    return directory.teams_by_company(Tables(spark, base_dir).teams)


def company_team_choices(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """The sign-up picker: each company's teams with their position, one per row."""
    return directory.company_team_choices(Tables(spark, base_dir).teams)


def distinct_values(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """The admin pages' choice lists: teams with responses, teams with active people, companies."""
    t = Tables(spark, base_dir)
    return directory.distinct_values(t.responses, t.participants, t.teams)


def all_teams(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Every known team (tracked or on the roster) except the demo team, with its sorted position."""
    t = Tables(spark, base_dir)
    return directory.all_teams(t.teams, t.participants)


def untracked_teams(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Roster teams missing from the teams table."""
    t = Tables(spark, base_dir)
    return directory.untracked_teams(t.participants, t.teams)


def order_demo_last(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Team names in code-point order with the demo team last."""
    return directory.order_demo_last(Tables(spark, base_dir).teams)


def roster(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """The admin roster of non-demo participants, ordered by team then pseudonym."""
    return directory.roster(Tables(spark, base_dir).participants)


def pending_registrations(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Pending sign-ups oldest first with their count."""
    return directory.pending_registrations(Tables(spark, base_dir).registrations)


def flag_reserved_teams(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Reserved-name flag for every tracked team name and every approval override."""
    t = Tables(spark, base_dir)
    names = t.teams.select(F.col("team").alias("name")).unionByName(
        t.approvals.select(F.col("team_override").alias("name")).where(F.col("name").isNotNull())
    )
    return directory.flag_reserved_teams(names)


def visible_teams(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Which teams each dashboard viewer may see."""
    t = Tables(spark, base_dir)
    return directory.visible_teams(t.viewers, t.participants, t.teams, t.responses)


def viewer_scopes(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """What each dashboard viewer may see: everything, or single teams."""
    t = Tables(spark, base_dir)
    return directory.viewer_scopes(t.viewers, t.participants, t.responses)


def latest_responses(spark: SparkSession, base_dir: Folders, k: int = 100) -> DataFrame:
    """The newest ``k`` responses of each non-demo team."""
    out = directory.latest_responses(Tables(spark, base_dir).responses, k)
    return out.drop("anon_token")


def audit_checkins(spark: SparkSession, base_dir: Folders, k: int = 100) -> DataFrame:
    """Admin audit of each team's newest responses with the pseudonym recovered from the roster."""
    t = Tables(spark, base_dir)
    return directory.audit_checkins(t.responses, t.participants, k)


def company_of_teams(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Each team's company parsed from its name: the strict variant (NULL) and the display one."""
    teams = Tables(spark, base_dir).teams
    return teams.select(
        "team",
        company_prefix("team").alias("parsed_company"),
        company_of("team").alias("display_company"),
    )


def pseudonymize(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Each roster entry's anonymous token."""
    p = Tables(spark, base_dir).participants
    return p.select("pseudonym", "team", anon_token_of("pseudonym", "team").alias("anon_token"))


def validate_names(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Name-rule flags for every roster pseudonym and team name."""
    p = Tables(spark, base_dir).participants
    return p.select(
        "pseudonym", "team", is_valid_name("pseudonym").alias("pseudonym_valid"), is_valid_name("team").alias("team_valid")
    )


def validate_emails(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """E-mail shape flag for every roster entry."""
    p = Tables(spark, base_dir).participants
    return p.select("pseudonym", "team", "email", is_valid_email("email").alias("email_valid"))


def dedupe_weekly(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Stored responses with one per person and Monday week, the first one."""
    return checkins.dedupe_weekly(Tables(spark, base_dir).responses)


def already_submitted(spark: SparkSession, base_dir: Folders, as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    """Anonymous tokens that already answered in the ISO week of ``as_of``."""
    return checkins.already_submitted(Tables(spark, base_dir).responses, as_of)


def resolve_tokens(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Each distinct check-in's participant, team and token status."""
    t = Tables(spark, base_dir)
    return checkins.resolve_tokens(t.submissions, t.participants).select("id", "pseudonym", "team", "status")


def validate_answers(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Whether each distinct check-in has three answers within their domains."""
    return checkins.validate_answers(Tables(spark, base_dir).submissions)


def duplicate_registrations(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Requested (e-mail, team) pairs of the sign-up batch that are already registered."""
    t = Tables(spark, base_dir)
    return registrations.duplicate_registrations(t.signups, t.registrations)


def reminder_recipients(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Who gets this week's reminder: active participants with an e-mail in the reminded teams."""
    return reminders.reminder_recipients(Tables(spark, base_dir).participants).drop("token")


def message_outbox(spark: SparkSession, base_dir: Folders, app_url: str = "https://pulse.example/checkin") -> DataFrame:
    """The reminder messages of this week's run with personal check-in links (nothing is sent)."""
    return reminders.message_outbox(Tables(spark, base_dir).participants, app_url)


def reminder_recency(spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per reminded team: the latest reminder and whole days since."""
    t = Tables(spark, base_dir)
    return reminders.reminder_recency(t.reminder_log, reminders.default_reminder_teams(t.participants), as_of)


def resolve_rename_chains(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Each renamed team's final current name, following rename chains and flagging cycles."""
    return maintenance.resolve_rename_chains(Tables(spark, base_dir).renames)


def participation_streaks(spark: SparkSession, base_dir: Folders, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per person and team: weeks answered and the longest and current runs of consecutive weeks."""
    return engagement.participation_streaks(Tables(spark, base_dir).responses, as_of)


def workload_mood_link(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Per team: how weekly workload and weekly mood move together over its history."""
    return metrics.workload_mood_link(metrics.weekly_team_metrics(Tables(spark, base_dir).responses))


def reminder_effect(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Per reminder: people answering in the 48 hours before and after it, and the lift per active person."""
    t = Tables(spark, base_dir)
    return reminders.reminder_effect(t.reminder_log, t.responses, t.participants)


def mood_distribution(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Per team and week: answers per mood value 1 to 5."""
    return metrics.mood_distribution(Tables(spark, base_dir).responses)


def response_rate_weekly(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Answers per person who was active that week, by team and week."""
    t = Tables(spark, base_dir)
    return membership.response_rate_weekly(t.responses, t.roster_history)


def anonymous_report(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Weekly results per team in which no figure rests on fewer than three people."""
    t = Tables(spark, base_dir)
    return organisation.anonymous_report(t.responses, t.teams)


def mood_change_sources(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Whether a team's mood moved because people feel different or because different people answered."""
    return metrics.mood_change_sources(Tables(spark, base_dir).responses)


def consent_audit(spark: SparkSession, base_dir: Folders) -> DataFrame:
    """Each participant's consent on record, and the answers stored before or without it."""
    t = Tables(spark, base_dir)
    return identity.consent_audit(t.participants, t.registrations, t.responses)
