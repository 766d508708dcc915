"""The 35 match features worked out in plain Python, match by match, to compare the Spark jobs with."""

import math
from collections import defaultdict
from datetime import date
from statistics import mean, median

POINTS = {"W": 3, "D": 1, "L": 0}


def match_order(m):
    return (m["match_date"] is None, m["match_date"] or date.min, m["season"], m["source_file"], m["line_no"])


def _key(m):
    return m["source_file"], m["line_no"]


def _percentile(values, q):
    at = q * (len(values) - 1)
    low = math.floor(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def _sides(m):
    won, lost = ("W", "L") if m["result"] == "H" else ("L", "W") if m["result"] == "A" else ("D", "D")
    yield "home", m["home_team"], m["away_team"], m["home_goals"], m["away_goals"], POINTS[won]
    yield "away", m["away_team"], m["home_team"], m["away_goals"], m["home_goals"], POINTS[lost]


def _tiers(matches):
    """A function (season, team) -> tier of that season's standings; None where there are fewer than three teams."""
    points = defaultdict(lambda: defaultdict(list))
    for m in matches:
        for _, team, _, _, _, won in _sides(m):
            if team is not None:
                points[m["season"]][team].append(won)

    def tier(season, team):
        table = {t: mean(p) for t, p in points[season].items()}
        if len(table) < 3:
            return None
        values = sorted(table.values())
        own = table.get(team, 0)
        return "top" if own >= _percentile(values, 0.67) else "bottom" if own <= _percentile(values, 0.33) else "mid"

    return tier


def _after(rows):
    """Rolling values after the last of a team's ``rows``."""
    points = [r["points"] for r in rows]
    streak = 0
    while streak < len(points) and points[-1 - streak] == 3:
        streak += 1
    weights = [0.2**i for i in range(len(points))]
    near = lambda tier: [r["points"] for r in rows[-3:] if r["tier"] == tier]
    return {
        "form": sum(points[-5:]),
        "goal_diff": sum(r["for"] - r["against"] for r in rows[-5:]),
        "streak": streak,
        "ewm_form": sum(w * p for w, p in zip(weights, reversed(points))) / sum(weights),
        "momentum": mean(points[-3:]) - mean(points[-10:]) if len(points) > 2 else None,
        "vs_top": mean(near("top")) if near("top") else None,
        "vs_bottom": mean(near("bottom")) if near("bottom") else None,
    }


def _elo(matches):
    rating, out = defaultdict(lambda: 1500.0), {}
    for m in matches:
        h, a = m["home_team"], m["away_team"]
        if h is None or a is None:
            out[_key(m)] = (None, None)
            continue
        out[_key(m)] = rating[h], rating[a]
        gained = 32 * ({"H": 1, "D": 0.5, "A": 0}[m["result"]] - 1 / (1 + 10 ** ((rating[a] - rating[h] - 100) / 400)))
        rating[h] += gained
        rating[a] -= gained
    return out


def _league_features(matches, positional):
    matches = sorted(matches, key=match_order)
    n = len(matches)
    share = lambda rows, result: sum(m["result"] == result for m in rows) / len(rows)
    tier, elo = _tiers(matches), _elo(matches)
    history, venue_rows, place = defaultdict(list), defaultdict(int), {}
    for m in matches:
        for venue, team, opponent, scored, conceded, won in _sides(m):
            if team is not None:
                history[team].append({"points": won, "for": scored, "against": conceded, "tier": tier(m["season"], opponent)})
                venue_rows[team, venue] += 1
                place[_key(m), venue] = len(history[team]), venue_rows[team, venue]

    def draw_tendency(team):
        if team is None:
            return 0.23
        rates = [share(rows, "D") for rows in ([m for m in matches if m[f"{v}_team"] == team] for v in ("home", "away")) if rows]
        return mean(rates)

    prior = {"H": 0.45, "D": 0.25, "A": 0.30}
    prior = {r: share(matches, r) or absent for r, absent in prior.items()}
    goals = lambda rows: mean(m["home_goals"] + m["away_goals"] for m in rows)
    out = []
    for i, m in enumerate(matches):
        f = {"home_rating": elo[_key(m)][0], "away_rating": elo[_key(m)][1]}
        for venue, team, *_ in _sides(m):
            names = ["ppg", "avg_for", "avg_against", "form", "goal_diff", "streak", "ewm_form", "momentum", "vs_top", "vs_bottom"]
            values = dict.fromkeys(names)
            if team is not None:
                number, at_venue = place[_key(m), venue]
                earlier = history[team][: number - 1]
                usual = (1.5, 1.0) if venue == "home" else (1.0, 1.5)
                if positional:
                    own = _after(history[team][:number])
                    values |= _after(history[team][:at_venue]) | {t: own[t] for t in ("vs_top", "vs_bottom")}
                elif earlier:
                    values |= _after(earlier)
                values["ppg"] = mean(r["points"] for r in earlier) if earlier else 0
                values["avg_for"] = mean(r["for"] for r in earlier) if earlier else usual[0]
                values["avg_against"] = mean(r["against"] for r in earlier) if earlier else usual[1]
            f |= {f"{venue}_{k}": v for k, v in values.items()}
        pair = {m["home_team"], m["away_team"]}
        met = [] if None in pair else [e for e in matches[:i] if {e["home_team"], e["away_team"]} == pair]
        won = lambda team: mean(team == {"H": e["home_team"], "A": e["away_team"]}.get(e["result"]) for e in met)
        f["h2h_home_rate"] = won(m["home_team"]) if met else prior["H"]
        f["h2h_away_rate"] = won(m["away_team"]) if met else prior["A"]
        f["h2h_draw_rate"] = share(met, "D") if met else prior["D"]
        f["h2h_avg_goals"] = goals(met or matches)
        f["draw_likelihood"] = (draw_tendency(m["home_team"]) + draw_tendency(m["away_team"])) / 2
        f["home_advantage"] = 2 * (share(matches, "H") or 0.45) if n > 100 else 1
        out.append((m, f))

    middle = {}
    for c in ("home_ppg", "away_ppg", "home_form", "away_form"):
        known = [f[c] for _, f in out if f[c] is not None]
        middle[c] = median(known) if known else None
    fill = {
        "home_rating": 1500, "away_rating": 1500, "home_avg_for": 1.5, "home_avg_against": 1.0, "away_avg_for": 1.2, "away_avg_against": 1.5,
        "home_goal_diff": 0, "away_goal_diff": 0, "home_streak": 0, "away_streak": 0, "home_momentum": 0, "away_momentum": 0,
        "home_vs_top": 1.0, "away_vs_top": 0.5, "home_vs_bottom": 2.0, "away_vs_bottom": 1.5, **middle,
    }
    for _, f in out:
        for c in ("rating", "form", "momentum"):
            known = f[f"home_{c}"] is not None and f[f"away_{c}"] is not None
            f[f"{c}_diff"] = f[f"home_{c}"] - f[f"away_{c}"] if known else 0
            if c != "momentum":
                name, limit = ("closely_matched", 50) if c == "rating" else ("similar_form", 3)
                f[name] = int(known and abs(f[f"{c}_diff"]) < limit)
        for venue in ("home", "away"):
            f[f"{venue}_last_win"] = int((f[f"{venue}_streak"] or 0) > 0)
        for c, value in fill.items():
            f[c] = value if f[c] is None else f[c]
        for venue in ("home", "away"):
            if f[f"{venue}_ewm_form"] is None:
                f[f"{venue}_ewm_form"] = None if f[f"{venue}_form"] is None else f[f"{venue}_form"] / 5
    return {_key(m): f for m, f in out}


def match_features(matches, positional=False):
    """(source_file, line_no) -> feature name -> value, for match rows given as dicts."""
    leagues = defaultdict(list)
    for m in matches:
        leagues[m["league"]].append(m)
    return {k: f for rows in leagues.values() for k, f in _league_features(rows, positional).items()}
