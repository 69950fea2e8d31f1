"""Plain-Python versions of the batch rules, applied one request at a time, to check the Spark jobs."""

from __future__ import annotations

import re

import pandas as pd
import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
NAME_RE = re.compile(r"^[a-zA-Z0-9äöüÄÖÜß\s\-·]{1,60}$")
EMAIL_RE = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")


def strip(s):
    return None if s is None else s.strip(WS)


def valid_name(s):
    return bool(s is not None and NAME_RE.match(strip(s)) and "\n" not in strip(s)[-1:])


def valid_email(s):
    return bool(s is not None and EMAIL_RE.match(strip(s)))


def reserved(s):
    return s is not None and strip(s).lower() == "demo-team"


def table(base: str, name: str) -> list[dict]:
    df = pq.read_table(f"{base}/{name}.parquet").to_pandas()
    df = df.astype(object).where(pd.notna(df), None)
    return df.to_dict("records")


def known_teams(teams, participants):
    names = {r["team"] for r in teams} | {r["team"] for r in participants}
    return {n for n in names if n not in (None, "", "Demo-Team")}


def signups(base: str) -> dict[int, str | None]:
    """id -> reason (None when accepted) for the sign-up batch."""
    regs = table(base, "registrations")
    pairs = {(r["email"], r["requested_team"]) for r in regs}
    accepted_pairs: set = set()
    out = {}
    rows = sorted(table(base, "signups"), key=lambda r: (r["created_at"], r["id"]))
    for s in rows:
        first, email, pseudo = strip(s["first_name"]), strip(s["email"]), strip(s["pseudonym"])
        teams = [t for t in dict.fromkeys(list(s["teams"]) if s["teams"] is not None else []) if t]
        if s["consent"] is not True:
            reason = "no_consent"
        elif not first or not email or not pseudo:
            reason = "missing_field"
        elif not teams:
            reason = "no_team"
        elif not valid_name(first):
            reason = "bad_first_name"
        elif not valid_email(email):
            reason = "bad_email"
        elif not valid_name(pseudo):
            reason = "bad_pseudonym"
        elif any((email, t) in pairs for t in teams):
            reason = "already_registered"
        elif any((email, t) in accepted_pairs for t in teams):
            reason = "batch_conflict"
        else:
            reason = None
            accepted_pairs |= {(email, t) for t in teams}
        out[s["id"]] = reason
    return out


def approvals(base: str) -> list[tuple]:
    """(registration_id, team, pseudonym, accepted, reason) for each distinct approval."""
    regs = {r["id"]: r for r in table(base, "registrations") if r["status"] == "ausstehend"}
    members = {(p["pseudonym"], p["team"]) for p in table(base, "participants")}
    rows = {(a["registration_id"], a["team_override"]) for a in table(base, "approvals")}
    ordered = sorted(rows, key=lambda a: (a[0], a[1] is not None, a[1] or ""))
    approved_ids: set = set()
    out = []
    for rid, override in ordered:
        reg = regs.get(rid)
        target = strip(override) if override is not None else (reg["requested_team"] if reg else None)
        pseudo = reg["pseudonym"] if reg else None
        if reg is None:
            reason = "no_registration"
        elif rid in approved_ids:
            reason = "duplicate_request"
        elif not valid_name(target):
            reason = "bad_team"
        elif reserved(target):
            reason = "reserved_team"
        elif not valid_name(pseudo):
            reason = "bad_pseudonym"
        elif (pseudo, target) in members:
            reason = "exists"
        else:
            reason = None
            approved_ids.add(rid)
            members.add((pseudo, target))
        out.append((rid, target, pseudo, reason is None, reason))
    return out


def renames(base: str) -> dict[int, str | None]:
    """id -> reason (None when accepted) for the rename batch, decided against the tables before it."""
    teams, companies = table(base, "teams"), table(base, "companies")
    existing = {"team": known_teams(teams, table(base, "participants")), "company": {c["company"] for c in companies}}
    sources: set = set()
    targets: set = set()
    out = {}
    for r in sorted(table(base, "renames"), key=lambda r: (r["requested_at"], r["id"])):
        kind, old, new = r["kind"], r["old_name"], strip(r["new_name"])
        if old not in existing[kind]:
            reason = "unknown"
        elif not new:
            reason = "empty"
        elif new == old:
            reason = "unchanged"
        elif not valid_name(new):
            reason = "bad_name"
        elif kind == "team" and reserved(new):
            reason = "reserved"
        elif new in existing[kind]:
            reason = "taken"
        elif {(kind, old), (kind, new)} & (sources | targets):
            reason = "conflict"
        else:
            reason = None
            sources.add((kind, old))
            targets.add((kind, new))
        out[r["id"]] = reason
    return out
