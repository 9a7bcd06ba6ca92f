"""Plain-Python versions of the silver and gold rules, used as brute-force oracles.

They follow the rules row by row with the standard ``json`` module (which, like Spark,
accepts bare NaN and Infinity tokens) and are only meant for the small tables tests use.
"""

from __future__ import annotations

import json
import math
import re

ISO3 = re.compile(r"\A[^\W\d_]{3}\Z")
ASCII_DIGITS = re.compile(r"\A[0-9]+\Z")
INT32_MAX = 2**31 - 1


def _text(v):
    """A JSON field read as text the way a string-typed field is read."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def candidate(payload: str, indicator_id: str, ingestion_ts):
    """The silver candidate of one landed row, or None."""
    try:
        rec = json.loads(payload)
    except (ValueError, TypeError):
        return None
    if not isinstance(rec, dict):
        return None
    code = rec.get("countryiso3code")
    if not (isinstance(code, str) and ISO3.match(code)):
        return None
    date = rec.get("date")
    if isinstance(date, bool) or date is None or isinstance(date, (float, dict, list)):
        return None
    date_text = date if isinstance(date, str) else str(date)
    if not ASCII_DIGITS.match(date_text) or int(date_text) > INT32_MAX:
        return None
    ind = rec.get("indicator") if isinstance(rec.get("indicator"), dict) else {}
    cty = rec.get("country") if isinstance(rec.get("country"), dict) else {}
    v = rec.get("value")
    value = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    d = rec.get("decimal")
    decimal = d if isinstance(d, int) and not isinstance(d, bool) and -(2**31) <= d <= INT32_MAX else None
    return {
        "indicator_id": indicator_id,
        "indicator_code": _text(ind.get("id")),
        "indicator_name": _text(ind.get("value")),
        "country_code2": _text(cty.get("id")),
        "country_name": _text(cty.get("value")),
        "country_iso3": code,
        "year": int(date_text),
        "value": value,
        "unit": _text(rec.get("unit")),
        "obs_status": _text(rec.get("obs_status")),
        "decimal": decimal,
        "ingestion_ts": ingestion_ts,
    }


def _byte_key(s):
    return (1, b"") if s is None else (0, s.encode("utf-8"))


def selection_key(c):
    """Sort key whose minimum is the winning candidate."""
    ts = c["ingestion_ts"]
    v = c["value"]
    ts_key = (1, 0) if ts is None else (0, -ts)
    if v is None:
        v_key = (2, 0.0)
    elif math.isnan(v):
        v_key = (0, 0.0)
    else:
        v_key = (1, -v)
    rest = [_byte_key(c[k]) for k in ("indicator_code", "indicator_name", "country_code2", "country_name", "unit", "obs_status")]
    dec = (1, 0) if c["decimal"] is None else (0, c["decimal"])
    return (ts_key, v_key, *rest, dec)


def silver(rows):
    """rows: iterable of (payload, indicator_id, ingestion_ts as epoch micros or None)."""
    best = {}
    for payload, ind, ts in rows:
        c = candidate(payload, ind, ts)
        if c is None:
            continue
        k = (c["indicator_id"], c["country_iso3"], c["year"])
        if k not in best or selection_key(c) < selection_key(best[k]):
            best[k] = c
    return best


GOLD_IDS = {
    "NY.GDP.MKTP.CD": "gdp_current_usd",
    "NY.GDP.MKTP.KD.ZG": "gdp_growth_pct_ind",
    "NY.GDP.PCAP.CD": "gdp_per_capita_ind",
    "SP.POP.GROW": "population_growth_pct_ind",
    "SP.POP.TOTL": "population_total",
}


def _growth(v, p):
    if v is None or p is None or p == 0:
        return None
    return (v - p) / p


def gold(silver_rows):
    """Gold metrics keyed by (country_iso3, country_name, year)."""
    groups = {}
    for r in silver_rows:
        k = (r["country_iso3"], r["country_name"], r["year"])
        g = groups.setdefault(k, {c: None for c in GOLD_IDS.values()})
        col = GOLD_IDS.get(r["indicator_id"])
        if col is not None:
            g[col] = r["value"]
    out = {}
    by_country = {}
    for k in groups:
        by_country.setdefault(k[0], []).append(k)
    for code, keys in by_country.items():
        keys.sort(key=lambda k: (k[2], (0, b"") if k[1] is None else (1, k[1].encode("utf-8"))))
        prev = None
        for k in keys:
            g = dict(groups[k])
            pop, gdp, pc = g["population_total"], g["gdp_current_usd"], g["gdp_per_capita_ind"]
            if pc is not None:
                g["gdp_per_capita"] = pc
            elif gdp is not None and pop is not None and (pop > 0 or math.isnan(pop)):
                g["gdp_per_capita"] = gdp / pop
            else:
                g["gdp_per_capita"] = None
            pp = prev["population_total"] if prev else None
            pg = prev["gdp_current_usd"] if prev else None
            g["population_yoy_growth_calc"] = _growth(pop, pp)
            g["gdp_yoy_growth_calc"] = _growth(gdp, pg)
            pr = g["population_growth_pct_ind"]
            gr = g["gdp_growth_pct_ind"]
            g["population_yoy_growth"] = pr / 100.0 if pr is not None else g["population_yoy_growth_calc"]
            g["gdp_yoy_growth"] = gr / 100.0 if gr is not None else g["gdp_yoy_growth_calc"]
            out[k] = g
            prev = groups[k]
    return out


# -- brute-force versions of the analytic queries --------------------------------------------

POP_ID, GDP_ID = "SP.POP.TOTL", "NY.GDP.MKTP.CD"


def rep(v):
    """A value that is neither None nor NaN."""
    return v is not None and not math.isnan(v)


def indicator_coverage(silver_rows):
    out = {}
    for r in silver_rows:
        o = out.setdefault(r["indicator_id"], {"row_count": 0, "non_null_rows": 0, "econ": set(), "years": []})
        o["row_count"] += 1
        if rep(r["value"]):
            o["non_null_rows"] += 1
            o["econ"].add(r["country_iso3"])
            o["years"].append(r["year"])
    return {
        k: (o["row_count"], o["non_null_rows"], len(o["econ"]), min(o["years"], default=None),
            max(o["years"], default=None), o["non_null_rows"] / o["row_count"])
        for k, o in out.items()
    }


def coverage_by_year(silver_rows):
    out = {}
    for r in silver_rows:
        o = out.setdefault((r["indicator_id"], r["year"]), [0, 0])
        o[0] += 1
        o[1] += rep(r["value"])
    return {k: (a, b, b / a) for k, (a, b) in out.items()}


def indicator_year_stats(silver_rows):
    out = {}
    for r in silver_rows:
        out.setdefault((r["indicator_id"], r["year"]), []).append(r["value"])
    res = {}
    for k, vs in out.items():
        good = [v for v in vs if rep(v)]
        res[k] = (len(vs), len(good), min(good, default=None), max(good, default=None),
                  sum(good) / len(good) if good else None)
    return res


def obs_status_breakdown(silver_rows):
    out = {}
    for r in silver_rows:
        o = out.setdefault((r["indicator_id"], r["obs_status"]), [0, 0])
        o[0] += 1
        o[1] += rep(r["value"])
    return {k: tuple(v) for k, v in out.items()}


def most_recent_values(silver_rows):
    best = {}
    for r in silver_rows:
        if not rep(r["value"]):
            continue
        k = (r["indicator_id"], r["country_iso3"])
        if k not in best or r["year"] > best[k][0]:
            best[k] = (r["year"], r["value"], r["country_name"])
    return best


def stale_series(silver_rows, cutoff=2020):
    last = {}
    for r in silver_rows:
        k = (r["indicator_id"], r["country_iso3"])
        cur = last.setdefault(k, (None, None))
        if rep(r["value"]) and (cur[0] is None or r["year"] > cur[0]):
            last[k] = (r["year"], r["value"])
    return {k: v for k, v in last.items() if v[0] is None or v[0] < cutoff}


def series_gaps(silver_rows):
    years = {}
    for r in silver_rows:
        if rep(r["value"]):
            years.setdefault((r["indicator_id"], r["country_iso3"]), set()).add(r["year"])
    out = {}
    for (i, c), ys in years.items():
        for y in range(min(ys) + 1, max(ys)):
            if y not in ys:
                out[(i, c, y)] = ()
    return out


def economy_completeness(silver_rows):
    per = {}
    for r in silver_rows:
        if r["indicator_id"] not in GOLD_IDS:
            continue
        per.setdefault(r["country_iso3"], {}).setdefault(r["year"], set())
        if rep(r["value"]):
            per[r["country_iso3"]][r["year"]].add(r["indicator_id"])
    out = {}
    for c, ys in per.items():
        complete = [y for y, s in ys.items() if len(s) == len(GOLD_IDS)]
        out[c] = (len(ys), len(complete), max(complete, default=None))
    return out


def _newest_key(r, *cols):
    ts = r["ingestion_ts"]
    return ((1, 0) if ts is None else (0, -ts), *[_byte_key(r[c]) for c in cols])


def country_dimension(silver_rows):
    by = {}
    for r in silver_rows:
        by.setdefault(r["country_iso3"], []).append(r)
    out = {}
    for c, rows in by.items():
        w = min(rows, key=lambda r: _newest_key(r, "country_name", "country_code2"))
        years = [r["year"] for r in rows]
        out[c] = (w["country_code2"], w["country_name"], min(years), max(years), len({r["indicator_id"] for r in rows}))
    return out


def indicator_dimension(silver_rows):
    by = {}
    for r in silver_rows:
        by.setdefault(r["indicator_id"], []).append(r)
    out = {}
    for i, rows in by.items():
        w = min(rows, key=lambda r: _newest_key(r, "indicator_name", "indicator_code"))
        years = [r["year"] for r in rows]
        out[i] = (w["indicator_code"], w["indicator_name"], len({r["country_iso3"] for r in rows}), min(years), max(years))
    return out


def _levels(silver_rows):
    lv = {}
    for r in silver_rows:
        if r["indicator_id"] in (POP_ID, GDP_ID):
            d = lv.setdefault((r["country_iso3"], r["year"]), {"pop": None, "gdp": None})
            d["pop" if r["indicator_id"] == POP_ID else "gdp"] = r["value"]
    return lv


def annual_growth_strict(silver_rows):
    lv = _levels(silver_rows)

    def g(v, p):
        return (v - p) / p if rep(v) and rep(p) and p != 0 else None

    out = {}
    for (c, y), d in lv.items():
        prev = lv.get((c, y - 1), {"pop": None, "gdp": None})
        out[(c, y)] = (g(d["pop"], prev["pop"]), g(d["gdp"], prev["gdp"]))
    return out


def cagr_first_last(silver_rows):
    per = {}
    for r in silver_rows:
        if r["indicator_id"] in (POP_ID, GDP_ID):
            d = per.setdefault(r["country_iso3"], {POP_ID: {}, GDP_ID: {}})
            if rep(r["value"]):
                d[r["indicator_id"]][r["year"]] = r["value"]
    out = {}
    for c, d in per.items():
        row = []
        for i in (POP_ID, GDP_ID):
            ys = d[i]
            if not ys:
                row += [None, None, None]
                continue
            fy, ly = min(ys), max(ys)
            first, last = ys[fy], ys[ly]
            ok = ly != fy and first > 0 and last >= 0
            row += [fy, ly, (last / first) ** (1 / (ly - fy)) - 1 if ok else None]
        out[c] = tuple(row)
    return out


def dense_country_year_panel(silver_rows):
    span, seen = {}, set()
    for r in silver_rows:
        c = r["country_iso3"]
        lo, hi = span.get(c, (r["year"], r["year"]))
        span[c] = (min(lo, r["year"]), max(hi, r["year"]))
        seen.add((c, r["year"]))
    lv = _levels(silver_rows)
    out = {}
    for c, (lo, hi) in span.items():
        for y in range(lo, hi + 1):
            d = lv.get((c, y), {"pop": None, "gdp": None})
            out[(c, y)] = ((c, y) in seen, d["pop"], d["gdp"])
    return out


def forward_filled_panel(panel):
    out = {}
    for c in sorted({k[0] for k in panel}):
        years = sorted(y for cc, y in panel if cc == c)
        lp = lg = (None, None)
        for y in years:
            _, p, g = panel[(c, y)]
            if rep(p):
                lp = (p, y)
            if rep(g):
                lg = (g, y)
            out[(c, y)] = (lp[0], lp[1], lg[0], lg[1])
    return out


def rolling_gdp_growth_3y(gold_rows):
    by = {}
    for k, g in gold_rows.items():
        by.setdefault(k[0], []).append((k[2], g["gdp_yoy_growth"]))
    out = {}
    for k in gold_rows:
        vals = [v for y, v in by[k[0]] if k[2] - 2 <= y <= k[2] and rep(v)]
        out[k] = (len(vals), sum(vals) / len(vals) if vals else None)
    return out


def top_gdp_per_capita_by_year(gold_rows, k=10):
    by = {}
    for key, g in gold_rows.items():
        if rep(g["gdp_per_capita"]):
            by.setdefault(key[2], []).append((key, g["gdp_per_capita"]))
    out = {}
    for y, rows in by.items():
        for key, v in rows:
            rank = 1 + sum(1 for _, w in rows if w > v)
            if rank <= k:
                out[(y, key[0], key[1])] = (rank, v)
    return out


def latest_non_null_kpis(gold_rows):
    out = {}
    for key, g in gold_rows.items():
        o = out.setdefault(key[0], {})
        for c in ("gdp_per_capita", "population_yoy_growth", "gdp_yoy_growth"):
            if rep(g[c]):
                cand = (key[2], g[c])
                if c not in o or cand > o[c]:
                    o[c] = cand
    res = {}
    for c, o in out.items():
        row = []
        for col in ("gdp_per_capita", "population_yoy_growth", "gdp_yoy_growth"):
            row += list(o.get(col, (None, None)))
        res[c] = tuple(row)
    return res


def kpi_source_breakdown(gold_rows):
    out = {}
    trip = (("gdp_per_capita_ind", "gdp_per_capita"), ("population_growth_pct_ind", "population_yoy_growth"),
            ("gdp_growth_pct_ind", "gdp_yoy_growth"))
    for key, g in gold_rows.items():
        o = out.setdefault(key[2], [0] * 10)
        o[0] += 1
        for i, (r, f) in enumerate(trip):
            if g[r] is not None:
                o[1 + 3 * i] += 1
            elif g[f] is not None:
                o[2 + 3 * i] += 1
            else:
                o[3 + 3 * i] += 1
    return {k: tuple(v) for k, v in out.items()}


def growth_discrepancy_audit(gold_rows, d=0.02):
    out = {}
    for key, g in gold_rows.items():
        for m, pct, calc in (("population", "population_growth_pct_ind", "population_yoy_growth_calc"),
                             ("gdp", "gdp_growth_pct_ind", "gdp_yoy_growth_calc")):
            if rep(g[pct]) and rep(g[calc]):
                diff = g[pct] / 100.0 - g[calc]
                if abs(diff) > d:
                    out[(m, *key)] = (g[pct] / 100.0, g[calc], diff)
    return out


def per_capita_discrepancy_audit(gold_rows, r=0.01):
    out = {}
    for key, g in gold_rows.items():
        pc, gdp, pop = g["gdp_per_capita_ind"], g["gdp_current_usd"], g["population_total"]
        if rep(pc) and rep(gdp) and pop is not None and (math.isnan(pop) or pop > 0):
            ratio = gdp / pop
            rel = (pc - ratio) / abs(ratio) if ratio != 0 else None
            if rel is not None and (math.isnan(rel) or abs(rel) > r):
                out[key] = (pc, ratio, rel)
    return out


# -- vintage history -----------------------------------------------------------------------


def load_values(raw_rows):
    """{key: [(ts, load value)] in load order} from per-load winners."""
    per = {}
    for payload, ind, ts in raw_rows:
        c = candidate(payload, ind, ts)
        if c is None:
            continue
        k = (c["indicator_id"], c["country_iso3"], c["year"])
        slot = per.setdefault(k, {})
        if ts not in slot or selection_key(c) < selection_key(slot[ts]):
            slot[ts] = c
    out = {}
    for k, slot in per.items():
        order = sorted(slot, key=lambda t: (t is not None, t if t is not None else 0))
        out[k] = [(t, slot[t]["value"]) for t in order]
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def revision_history(lv):
    out = {}
    for k, loads in lv.items():
        n, prev = 0, None
        for i, (t, v) in enumerate(loads):
            if i == 0 or not _same(v, prev):
                n += 1
                out[(*k, n)] = (t, v, None if i == 0 else prev)
            prev = v
    return out


def load_change_log(lv):
    out = {}
    for k, loads in lv.items():
        prev = None
        for i, (t, v) in enumerate(loads):
            o = out.setdefault((t, k[0]), [0, 0, 0, 0])
            o[0] += 1
            if i == 0:
                o[1] += 1
            elif not _same(v, prev):
                o[2] += 1
            else:
                o[3] += 1
            prev = v
    return {k: tuple(v) for k, v in out.items()}


# -- audits of raw payloads ----------------------------------------------------------------


def parse_object(payload):
    try:
        rec = json.loads(payload)
    except (ValueError, TypeError):
        return None
    return rec if isinstance(rec, dict) else None


def value_ok(rec):
    if rec is None:
        return False
    if "value" not in rec:
        return True
    v = rec["value"]
    return v is None or isinstance(v, (bool, int, float))


def validate(rec):
    if rec is None:
        return (False, False, False, False)
    code = rec.get("countryiso3code")
    code_ok = isinstance(code, str) and len(code) == 3 and all(ch.isalpha() for ch in code)
    date = rec.get("date")
    year_ok = isinstance(date, str) and len(date) > 0 and all(ch.isdecimal() for ch in date)
    vok = value_ok(rec)
    return (code_ok, year_ok, vok, code_ok and year_ok and vok)


def reject_reason(payload, ind, ts):
    rec = parse_object(payload)
    if rec is None:
        return "not_object"
    code = rec.get("countryiso3code")
    if not (isinstance(code, str) and ISO3.match(code)):
        return "bad_country_code"
    if candidate(payload, ind, ts) is None:
        return "bad_year"
    return None


def payload_shape_drift(payloads):
    expected = ["indicator", "country", "countryiso3code", "date", "value", "unit", "obs_status", "decimal"]
    objs = [o for o in (parse_object(p) for p in payloads) if o is not None]
    counts = {k: 0 for k in expected}
    for o in objs:
        for k in set(o):
            counts[k] = counts.get(k, 0) + 1
    return {k: (k in expected, n, len(objs) - n) for k, n in counts.items()}


# -- saved response pages ------------------------------------------------------------------


def _load_body(body):
    """('ok', value) for valid JSON, ('bad', None) otherwise."""
    if body is None:
        return ("bad", None)
    try:
        return ("ok", json.loads(body))
    except ValueError:
        return ("bad", None)


def requests_of(run):
    items = [x.strip() for x in run["indicators"].split(",")]
    return [x for x in items if x]


def _number(meta, key):
    v = meta.get(key) if isinstance(meta, dict) else None
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def request_pages(attempts):
    """Of one request's attempts: (all announced pages are there, meta of page 1, records)."""
    resp = {}
    for p in sorted(attempts, key=lambda p: (p["attempt"], p["page_fetch_id"])):
        if p["http_status"] == 200:
            resp.setdefault(p["page"], _load_body(p["body"]))
    docs = {page: doc for page, (state, doc) in resp.items() if state == "ok"}
    wide = {page: doc for page, doc in docs.items() if isinstance(doc, list) and len(doc) >= 2}
    meta = wide[1][0] if 1 in wide else None
    due = None
    if 1 in docs:
        due = 1 if _number(meta, "pages") is None else _number(meta, "pages")
    whole = due is not None and all(page in docs for page in range(2, due + 1))
    counted = [doc[1] for page, doc in wide.items() if page == 1 or due is None or page <= due]
    return whole, meta, [r for items in counted if isinstance(items, list) for r in items]


def landing(pages, runs):
    """{run_id: (lands, [record json texts with requested id])} under the landing rule."""
    by = {}
    for p in pages:
        by.setdefault((p["run_id"], p["request_no"]), []).append(p)
    out = {}
    for run in runs:
        found = [(request_pages(by.get((run["run_id"], no), [])), ind) for no, ind in enumerate(requests_of(run), start=1)]
        out[run["run_id"]] = (all(f[0] for f, _ in found), [(r, ind) for f, ind in found for r in f[2]])
    return out


# -- raw-record audits ---------------------------------------------------------------------


def candidates(raw_rows):
    out = []
    for payload, ind, ts in raw_rows:
        c = candidate(payload, ind, ts)
        if c is not None:
            out.append(c)
    return out


def country_name_variants(cands):
    by = {}
    for c in cands:
        if c["country_name"] is None:
            continue
        by.setdefault(c["country_iso3"], []).append(c)
    out = {}
    for code, rows in by.items():
        names = sorted({r["country_name"] for r in rows}, key=lambda s: s.encode("utf-8"))
        if len(names) < 2:
            continue
        newest = min(rows, key=lambda r: _newest_key(r, "country_name"))
        out[code] = (len(names), names, newest["country_name"])
    return out


def same_load_conflicts(cands):
    by = {}
    for c in cands:
        if c["ingestion_ts"] is None:
            continue
        by.setdefault((c["indicator_id"], c["country_iso3"], c["year"], c["ingestion_ts"]), []).append(c["value"])
    out = {}
    for k, vs in by.items():
        distinct = []
        for v in vs:
            if not any(_same(v, d) for d in distinct):
                distinct.append(v)
        if len(vs) >= 2 and len(distinct) >= 2:
            good = [v for v in vs if rep(v)]
            out[k] = (len(vs), len(distinct), min(good, default=None), max(good, default=None))
    return out


def indicator_id_mismatches(raw):
    out = {}
    for r in raw:
        rec = parse_object(r["payload"])
        if rec is None:
            continue
        ind = rec.get("indicator")
        code = ind.get("id") if isinstance(ind, dict) else None
        code = _text(code)
        if code is not None and code == r["indicator_id"]:
            continue
        o = out.setdefault((r["indicator_id"], code), [0, []])
        o[0] += 1
        if r["ingestion_ts"] is not None:
            o[1].append(r["ingestion_ts"])
    return {k: (n, min(ts, default=None), max(ts, default=None)) for k, (n, ts) in out.items()}


def load_summary(raw):
    out = {}
    for r in raw:
        o = out.setdefault((r["ingestion_ts"], r["source"]), [0, set(), 0])
        o[0] += 1
        o[1].add(r["indicator_id"])
        o[2] += parse_object(r["payload"]) is not None
    return {k: (a, len(b), c) for k, (a, b, c) in out.items()}


def exact_duplicate_rows(raw):
    out = {}
    for r in raw:
        k = (r["payload"], r["indicator_id"], r["source"], r["ingestion_ts"])
        out[k] = out.get(k, 0) + 1
    return {k: n for k, n in out.items() if n >= 2}


def validation_summary(raw, silver_rows):
    out = {}
    for r in raw:
        o = out.setdefault(r["indicator_id"], [0, 0, 0, 0, 0])
        reason = reject_reason(r["payload"], r["indicator_id"], None)
        o[0] += 1
        o[{"not_object": 1, "bad_country_code": 2, "bad_year": 3, None: 4}[reason]] += 1
    per = {}
    for s in silver_rows:
        per[s["indicator_id"]] = per.get(s["indicator_id"], 0) + 1
    return {k: (*v, per.get(k, 0)) for k, v in out.items()}


def silver_scd2(hist):
    by = {}
    for (i, c, y, n), (t, v, p) in hist.items():
        by.setdefault((i, c, y), []).append((n, t, v))
    out = {}
    for k, revs in by.items():
        revs.sort()
        for j, (n, t, v) in enumerate(revs):
            nxt = revs[j + 1][1] if j + 1 < len(revs) else None
            last = j + 1 == len(revs)
            out[(*k, n)] = (v, t, None if last else nxt, last)
    return out


def revision_magnitude(hist):
    out = {}
    for (i, c, y, n), (t, v, p) in hist.items():
        if n < 2:
            continue
        o = out.setdefault((i, y), [0, set(), []])
        o[0] += 1
        o[1].add(c)
        if rep(v) and rep(p) and p != 0:
            o[2].append(abs(v - p) / abs(p))
    return {k: (n, len(s), sum(r) / len(r) if r else None) for k, (n, s, r) in out.items()}


def first_release_vs_latest(hist):
    by = {}
    for (i, c, y, n), (t, v, p) in hist.items():
        by.setdefault((i, c, y), []).append((n, t, v))
    out = {}
    for k, revs in by.items():
        revs.sort()
        _, t1, v1 = revs[0]
        vl = revs[-1][2]
        rel = (vl - v1) / abs(v1) if rep(v1) and rep(vl) and v1 != 0 else None
        out[k] = (t1, v1, vl, len(revs) - 1, rel)
    return out


def latest_kpis(gold_rows):
    best = {}
    for k in gold_rows:
        best[k[0]] = max(best.get(k[0], k[2]), k[2])
    return {k: g for k, g in gold_rows.items() if k[2] == best[k[0]]}


def kpi_changes(before, after):
    cols = ("gdp_per_capita", "population_yoy_growth", "gdp_yoy_growth")
    b = {(k[0], k[1]): (k[2], *[g[c] for c in cols]) for k, g in before.items()}
    a = {(k[0], k[1]): (k[2], *[g[c] for c in cols]) for k, g in after.items()}
    out = {}
    none = (None, None, None, None)
    for key in set(a) | set(b):
        x, y = b.get(key, none), a.get(key, none)
        if key not in b or key not in a or not all(_same(p, q) if isinstance(p, float) or isinstance(q, float) else p == q
                                                  for p, q in zip(x, y)):
            out[key] = (x[0], y[0], x[1], y[1], x[2], y[2], x[3], y[3])
    return out


def incoming_change_summary(current, incoming):
    out = {}
    for k, r in incoming.items():
        o = out.setdefault(k[0], [0, 0, 0])
        if k not in current:
            o[0] += 1
        elif not _same(r["value"], current[k]["value"]):
            o[1] += 1
        else:
            o[2] += 1
    return {k: tuple(v) for k, v in out.items()}


def quarantine(pages):
    out = {}
    for p in pages:
        s = p["http_status"]
        state, doc = _load_body(p["body"])
        if s == 200 and state == "ok" and isinstance(doc, list) and len(doc) >= 2:
            continue
        if s is None:
            reason = "no_response"
        elif s != 200:
            reason = "http_error"
        elif state == "bad":
            reason = "not_json"
        elif isinstance(doc, list) and doc and isinstance(doc[0], dict) and "message" in doc[0]:
            reason = "error_message"
        else:
            reason = "wrong_shape"
        out[p["page_fetch_id"]] = (p["run_id"], p["indicator_id"], p["page"], p["attempt"], s, reason)
    return out


def coerce_value(payload):
    """(value_raw, value_num) for an object payload, or None when it is no object."""
    rec = parse_object(payload)
    if rec is None:
        return None
    if "value" not in rec or rec["value"] is None:
        return (None, None)
    v = rec["value"]
    if isinstance(v, bool):
        raw = "true" if v else "false"
    elif isinstance(v, (int, float)):
        spelled = json.loads(payload, parse_float=str, parse_int=str, parse_constant=str)
        raw = spelled["value"]
    elif isinstance(v, str):
        raw = v
    else:
        raw = json.dumps(v, separators=(",", ":"))
    return (raw, number_text(raw))


NUMBER_TEXT = re.compile(r"\A\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*\Z")


def number_text(t):
    if t is None or not NUMBER_TEXT.match(t):
        return None
    return float(t.strip())


def page_audit(pages, runs):
    reqs = {}
    for run in runs:
        for no, ind in enumerate(requests_of(run), start=1):
            reqs[(run["run_id"], no)] = ind
    by = {}
    for p in pages:
        by.setdefault((p["run_id"], p["request_no"]), []).append(p)
    out = {}
    for key, ps in by.items():
        _, meta, records = request_pages(ps)
        ann_pages, ann_total, recs = _number(meta, "pages"), _number(meta, "total"), len(records)
        oks = [p for p in ps if p["http_status"] == 200]
        unusable = 0
        for p in oks:
            st, d = _load_body(p["body"])
            if not (st == "ok" and isinstance(d, list) and len(d) >= 2):
                unusable += 1
        ind = reqs.get(key, ps[0]["indicator_id"])
        out[key] = (ind, ann_pages, ann_total, len({p["page"] for p in oks}), unusable, recs, len(ps),
                    sum(1 for p in ps if p["http_status"] != 200))
    return out


def gdp_share_by_year(gold_rows):
    by = {}
    for k, g in gold_rows.items():
        if rep(g["gdp_current_usd"]):
            by.setdefault(k[2], []).append((k, g["gdp_current_usd"]))
    out = {}
    for y, rows in by.items():
        total = sum(v for _, v in rows)
        for k, v in rows:
            out[(y, k[0], k[1])] = (v, total, v / total if total != 0 else None)
    return out
